"""Tests that batch page selection matches a simulated sequential poller."""

import json
import random

import pytest

from reelmart.operators.pages import get_saved_pages
from tests.support import make_df, collect_tuples


def generate_pages() -> list[dict]:
    """Generate polling runs with missing, failed, empty and duplicate pages."""
    rng, pages = random.Random(7), []
    for run_id in range(60):
        for page in range(8):
            size, status = rng.choice([0, *[1, 2, 5] * 4]), rng.choice(
                [None, *[200] * 15]
            )
            body = json.dumps([{"event_key": str(n)} for n in range(size)])
            row = {"run_id": run_id, "page": page, "status": status, "body": body}
            pages += [row] * rng.choice([0, 2, *[1] * 12])
    return pages


def simulate_polling(pages: list[dict], limit: float) -> set[tuple]:
    sizes = {
        (p["run_id"], p["page"]): len(json.loads(p["body"]))
        for p in pages
        if p["status"]
    }
    saved_pages = set()
    for run_id in {page["run_id"] for page in pages}:
        page, offset = 1, 0
        while offset < limit and (size := sizes.get((run_id, page))):
            saved_pages.add((run_id, page, offset, min(size, limit - offset)))
            page, offset = page + 1, offset + size
    return saved_pages


@pytest.mark.parametrize("limit", [1, 6, 100, None])
def test_saved_pages_match_sequential_polling(spark, limit):
    pages = generate_pages()
    result = get_saved_pages(make_df(spark, "event_pages", pages), limit)
    expected = simulate_polling(pages, limit or float("inf"))
    assert (
        collect_tuples(result, "run_id", "page", "events_before", "saved") == expected
    )
