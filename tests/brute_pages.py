"""Plain-Python models of the page jobs, used as test oracles."""

import datetime
import math

from test_html_cards import brute_force_cards

SOURCE = "shop.example"


def complete(card):
    usable = (card["price_old"] is not None and card["price_new"] is not None) or card["price_actual"] is not None
    return all(card[k] is not None for k in ("title", "button", "description")) and usable


def outcome(page):
    if page["fetch_error"] is not None or page["html"] is None:
        return "error", 0, None
    cards = brute_force_cards(page["html"])
    if any(not complete(c) for c in cards):
        return "error", len(cards), cards
    return ("empty" if not cards else "ok"), len(cards), cards


def kept_pages_sequential(outcomes_by_page):
    """The crawler's loop: stop at page 1 unless ok, then walk pages in order,
    skipping error or absent pages and stopping at the first empty one."""
    if outcomes_by_page.get(1) != "ok":
        return []
    kept = [1]
    last = max(outcomes_by_page)
    for p in range(2, last + 1):
        o = outcomes_by_page.get(p, "error")
        if o == "empty":
            break
        if o == "ok":
            kept.append(p)
    return kept


def record(card, fetched_at):
    old, new, actual = card["price_old"], card["price_new"], card["price_actual"]
    if old is not None and new is not None:
        price, sale = old.strip(), new.strip()
    else:
        price, sale = actual.strip(), None
    if fetched_at.tzinfo is None:
        fetched_at = fetched_at.replace(tzinfo=datetime.timezone.utc)
    return (
        math.floor(fetched_at.timestamp()),
        SOURCE,
        card["title"].strip(),
        price,
        sale,
        card["button"].lower().strip() == "в корзину",
        card["description"].strip(),
    )
