"""How quality filters overlap: what each removes alone, after others and on average.

Every document gets a bit mask of the filters that it fails.  Per part of the corpus, the
documents that each set (coalition) of filters removes together are tabulated once; what a
filter removes at a step of any order is then a difference of two such figures.  The average
over all orders, the Shapley value, is the exact solution of a constrained least-squares fit
to the table: coalitions are weighted by the Shapley kernel, and the filters' shares must add
up to what all filters remove (Lundberg and Lee, 2017).
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import stored

_WORD_BREAK = r"[\x20\x09-\x0D]+"
COPY = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on one text: too short, repetitive, many capitals, markup characters."""
    words = F.array_remove(F.split(text, _WORD_BREAK), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Per document its id, part and ``failed``: bit i is set if it fails the i-th filter.

    The last filter, the copies, is failed by every text that also has a smaller id.  Texts
    are compared by their SHA-256, of which only the smallest id is kept per text.  A null text
    counts as empty, a null part as ''.  Rows that share both id and text are no copies of each
    other; a null id is larger than any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    id_ = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text).values())]
    checked = docs.select(id_.alias("id"), part.alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), sum(bits, F.lit(0)).alias("failed"))
    checked = stored(checked, "checked-texts")
    first = checked.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), 1 << len(bits)).otherwise(0)
    return checked.join(first, ["id", "digest"], "left").select("id", "part", (F.col("failed") + copy).alias("failed"))


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of ``n`` filters, the weight of every coalition's figure in its Shapley value.

    Minimise the sum over coalitions S of k(S) * (removed(S) - shares in S)^2, where the shares
    add up to removed(all).  The normal equations with a multiplier for the constraint are
    solved in rationals for all right-hand sides at once.
    """
    full = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + full + 1) for _ in range(n + 1)]
    for s in range(1, full):
        size = s.bit_count()
        kernel = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if s >> i & 1]
        for i in members:
            rows[i][n + 1 + s] += kernel
            for j in members:
                rows[i][j] += kernel
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + full] = Fraction(1)
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n + 1 :] for row in rows[:n]]


def filter_interactions(checked: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, with the documents concerned.

    ``checked`` has a row per document: part, failed, good and toxic (both boolean).  ``kept``
    are left after the step and ``removed`` go in it; ``redundant`` fail its filter but were
    gone before; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are the
    labelled ones among the removed.  ``shapley`` is the filter's removals summed over all orders.
    An empty table gives no rows.
    """
    n, full = len(filters), (1 << len(filters)) - 1
    masks = checked.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def removals(figure: str) -> Column:
        hit = [F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(figure)).otherwise(0)) for s in range(full + 1)]
        return F.array(*hit).alias(figure)

    table = masks.groupBy("part").agg(F.sum("documents").alias("total"), *[removals(c) for c in ("documents", "good", "toxic")])
    values = []
    for weights in shapley_weights(n):
        summed = [int(w * factorial(n)) * F.col("documents")[s] for s, w in enumerate(weights) if w]
        values.append(sum(summed[1:], summed[0]))

    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = (
        table.withColumn("shapleys", F.array(*values))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    )
    at = [F.instr("filter_order", name) for name in filters]
    before = sum((F.when(a < F.col("step"), 1 << i).otherwise(0) for i, a in enumerate(at)), F.lit(0))
    own = sum((F.when(a == F.col("step"), i).otherwise(0) for i, a in enumerate(at)), F.lit(0))
    steps = steps.withColumns({"before": before, "own": own}).withColumn("bit", F.expr("shiftleft(1, own)"))

    def added(figure: str, to: Column) -> Column:
        return F.get(figure, to.bitwiseOR(F.col("bit"))) - F.get(figure, to)

    removed = added("documents", F.col("before"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("documents", F.col("before").bitwiseOR(F.col("bit")))).alias("kept"),
        removed.alias("removed"),
        (F.get("documents", F.col("bit")) - removed).alias("redundant"),
        added("documents", F.lit(full).bitwiseXOR(F.col("bit"))).alias("unique_fails"),
        added("good", F.col("before")).alias("good_lost"),
        added("toxic", F.col("before")).alias("toxic_lost"),
        F.get("shapleys", F.col("own")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of the text filters and the copy filter on labelled documents.

    ``labels`` has doc_id, quality and toxic; a document without a label is neither good nor
    toxic, and of several labels for one id any 1 counts.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic")
    )
    marked = failed_filters(docs).join(known, "id", "left")
    return filter_interactions(marked.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}))
