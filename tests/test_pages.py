"""Page outcomes, pagination and ingest against plain-Python models."""

import random
from collections import defaultdict

from brute_pages import kept_pages_sequential, outcome, record

from conftest import bag
from vitrina import schemas
from vitrina.operators import pages as pg
from vitrina.plans import pages as jobs
from vitrina.plans.tables import fetched_pages


def _pages(spark, tables):
    return [r.asDict() for r in fetched_pages(spark, tables).collect()]


def test_pagination_matches_sequential_crawl_on_random_categories(spark):
    rng = random.Random(7)
    rows, model = [], {}
    for cat in range(300):
        n = rng.randint(1, 9)
        outcomes = {}
        for p in range(1, n + 1):
            if rng.random() < 0.15:
                continue  # a page number without a row
            outcomes[p] = rng.choice(["ok", "ok", "ok", "empty", "error"])
        if not outcomes:
            outcomes[1] = "ok"
        model[cat] = kept_pages_sequential(outcomes)
        rows += [("c", cat, p, o, 1, False) for p, o in outcomes.items()]
    df = spark.createDataFrame(rows, "crawl_id string, category_id int, page int, outcome string, card_count int, non_200 boolean")
    got = defaultdict(list)
    for r in pg.pagination_cutoff(df).collect():
        got[r.category_id].append(r.page)
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in model.items() if v}


def _check_folder(spark, tables):
    pages = _pages(spark, tables)
    by_group = defaultdict(dict)
    expected_outcomes, cards_of = [], {}
    for p in pages:
        o, n, cards = outcome(p)
        key = (p["crawl_id"], p["category_id"], p["page"])
        expected_outcomes.append((*key, o, n, None if p["status"] is None else p["status"] != 200))
        by_group[key[:2]][key[2]] = o
        cards_of[key] = (cards, p["fetched_at"])
    assert bag(jobs.page_outcomes(spark, tables).collect()) == bag(expected_outcomes)

    kept = {(g[0], g[1], p) for g, outs in by_group.items() for p in kept_pages_sequential(outs)}
    assert bag(jobs.kept_pages(spark, tables).collect()) == bag(kept)

    expected_records = [record(c, cards_of[k][1]) for k in kept for c in cards_of[k][0]]
    got = jobs.ingest_listings(spark, tables).collect()
    assert len(got) == len(expected_records)
    assert bag(got) == bag(expected_records)

    reasons = {}
    for g, outs in by_group.items():
        if outs.get(1) != "ok":
            reasons[g] = outs.get(1, "missing")
    failed = {(r.crawl_id, r.category_id): r.reason for r in jobs.failed_categories(spark, tables).collect()}
    assert failed == reasons


def test_page_jobs_on_sf001(spark, sf001):
    _check_folder(spark, sf001)


def test_page_jobs_on_odd(spark, odd):
    _check_folder(spark, odd)


def test_health_counts_add_up(spark, sf001):
    health = jobs.crawl_page_health(spark, sf001).collect()
    outcomes = jobs.page_outcomes(spark, sf001).collect()
    assert sum(h.pages for h in health) == len(outcomes)
    for h in health:
        assert h.pages == h.ok_pages + h.empty_pages + h.error_pages
        assert h.kept_pages <= h.ok_pages
    records = jobs.ingest_listings(spark, sf001).count()
    assert sum(h.kept_cards for h in health) == records


def test_page_errors_name_first_defect(spark):
    # Made-up pages: one failed fetch, one page whose second card lacks a button.
    good = '<div class="product-layout"><div class="us-module-title"><a>A</a></div><div class="us-product-list-description">d</div><span class="us-module-price-actual">1 руб.</span><a class="us-module-cart-btn button-cart">В корзину</a></div>'
    no_button = '<div class="product-layout"><div class="us-module-title"><a>B</a></div><div class="us-product-list-description">d</div><span class="us-module-price-actual">1 руб.</span></div>'
    rows = [
        ("c", 1, 1, "u", None, "timeout", None),
        ("c", 1, 2, "u", 200, None, good + no_button),
        ("c", 1, 3, "u", 200, None, good),
    ]
    df = spark.createDataFrame(
        [(*r[:6], None, r[6]) for r in rows],
        "crawl_id string, category_id int, page int, url string, status int, fetch_error string, fetched_at timestamp, html string",
    )
    errors = {r.page: (r.reason, r.position) for r in pg.page_errors(pg.extract_cards(df)).collect()}
    assert errors == {1: ("fetch_failed", None), 2: ("no_button", 1)}


def test_missing_pages_urls(spark):
    df = spark.createDataFrame([("c", 7, 1), ("c", 7, 4)], "crawl_id string, category_id int, page int")
    got = sorted((r.page, r.url) for r in pg.missing_pages(df).collect())
    base = "https://shop.example/index.php?route=product/category&path=7"
    assert got == [(2, base + "&page=2"), (3, base + "&page=3")]


def test_missing_pages_across_chunks(spark):
    rows = [("c", 1, p) for p in (1, 2, 5, 9, 10)] + [("c", 2, 3), ("d", 1, 0)]
    df = spark.createDataFrame(rows, "crawl_id string, category_id int, page int")
    got = sorted((r.crawl_id, r.category_id, r.page) for r in pg.missing_pages(df, chunk_pages=3).collect())
    assert got == [("c", 1, 3), ("c", 1, 4), ("c", 1, 6), ("c", 1, 7), ("c", 1, 8), ("c", 2, 1), ("c", 2, 2)]


def _brute_cards(spark, tables):
    from test_html_cards import brute_force_cards

    out = []
    for p in _pages(spark, tables):
        if p["html"] is None:
            continue
        for i, c in enumerate(brute_force_cards(p["html"])):
            out.append((p, i, c))
    return out


def _strip(text):
    return None if text is None else text.strip()


def test_card_jobs_match_brute_force(spark, odd):
    from brute_pages import complete

    cards = _brute_cards(spark, odd)
    def key(p, i):
        return (p["crawl_id"], p["category_id"], p["page"], i)

    assert bag(jobs.card_names(spark, odd).collect()) == bag([(*key(p, i), _strip(c["title"])) for p, i, c in cards])
    assert bag(jobs.card_descriptions(spark, odd).collect()) == bag([(*key(p, i), _strip(c["description"])) for p, i, c in cards])
    avail = [(*key(p, i), None if c["button"] is None else c["button"].lower().strip() == "в корзину") for p, i, c in cards]
    assert bag(jobs.card_availability(spark, odd).collect()) == bag(avail)
    prices = []
    for p, i, c in cards:
        if c["price_old"] is not None and c["price_new"] is not None:
            prices.append((*key(p, i), c["price_old"].strip(), c["price_new"].strip(), True))
        elif c["price_actual"] is not None:
            prices.append((*key(p, i), c["price_actual"].strip(), None, True))
        else:
            prices.append((*key(p, i), None, None, False))
    assert bag(jobs.card_prices(spark, odd).collect()) == bag(prices)
    stamped = [(*key(p, i), *record(c, p["fetched_at"])) for p, i, c in cards if complete(c)]
    assert bag(jobs.stamped_listings(spark, odd).collect()) == bag(stamped)


def test_error_and_health_jobs_match_brute_force(spark, sf001):
    from brute_pages import complete

    pages = _pages(spark, sf001)
    errors, groups = [], defaultdict(list)
    for p in pages:
        o, n, cards = outcome(p)
        groups[(p["crawl_id"], p["category_id"])].append((p, o, n))
        if o != "error":
            continue
        if p["fetch_error"] is not None or p["html"] is None:
            errors.append((p["crawl_id"], p["category_id"], p["page"], p["status"], p["fetch_error"], "fetch_failed", None))
            continue
        for i, c in enumerate(cards):
            if not complete(c):
                link_ok = c["title"] is not None
                reason = (
                    "no_title" if not link_ok else "no_button" if c["button"] is None
                    else "no_description" if c["description"] is None else "no_price"
                )
                errors.append((p["crawl_id"], p["category_id"], p["page"], p["status"], p["fetch_error"], reason, i))
                break
    assert bag(jobs.page_errors(spark, sf001).collect()) == bag(errors)

    health = []
    for (crawl, cat), rows in groups.items():
        outs = {p["page"]: o for p, o, _ in rows}
        kept = set(kept_pages_sequential(outs))
        empties = [p["page"] for p, o, _ in rows if o == "empty"]
        health.append((
            crawl, cat, len(rows),
            sum(o == "ok" for _, o, _ in rows), sum(o == "empty" for _, o, _ in rows), sum(o == "error" for _, o, _ in rows),
            sum(p["status"] is not None and p["status"] != 200 for p, _, _ in rows),
            len(kept), sum(p["page"] in kept and p["status"] != 200 for p, _, _ in rows),
            sum(n for p, _, n in rows if p["page"] in kept), min(empties) if empties else None,
        ))
    assert bag(jobs.crawl_page_health(spark, sf001).collect()) == bag(health)


def test_crawl_coverage_matches_brute_force(spark, sf001):
    pages = _pages(spark, sf001)
    listed = {r.category_id for r in spark.read.parquet(f"{sf001}/shop_categories.parquet").collect()}
    groups = defaultdict(dict)
    for p in pages:
        groups[(p["crawl_id"], p["category_id"])][p["page"]] = outcome(p)[0]
    expected = {}
    for (crawl, cat), outs in groups.items():
        kept = set(kept_pages_sequential(outs))
        e = expected.setdefault(crawl, [len(listed) * 10, 0, 0, 0, 0, 0, 0])
        for page, o in outs.items():
            if cat in listed and 1 <= page <= 10:
                e[1] += 1
                e[2 + ["ok", "empty", "error"].index(o)] += 1
                e[5] += page in kept
            else:
                e[6] += 1
    got = {r.crawl_id: r for r in jobs.crawl_coverage(spark, sf001).collect()}
    assert set(got) == set(expected)
    for crawl, (planned, fetched, ok, empty, error, kept, beyond) in expected.items():
        r = got[crawl]
        assert (r.planned, r.fetched, r.ok_pages, r.empty_pages, r.error_pages, r.kept_pages, r.never_fetched, r.beyond_plan) == (
            planned, fetched, ok, empty, error, kept, planned - fetched, beyond,
        )


def test_unparseable_page_is_reported_as_such(spark):
    rows = [("c", 1, 1, "u", 200, None, None, "AssertionError: x", None), ("c", 1, 2, "u", None, None, None, None, None)]
    errors = pg.page_errors(spark.createDataFrame(rows, schemas.PARSED_PAGES)).collect()
    assert {r.page: (r.reason, r.position) for r in errors} == {1: ("parse_failed", None), 2: ("fetch_failed", None)}
