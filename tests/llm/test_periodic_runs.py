"""Periodic runs against a search of all periods and places, on made-up texts with odd ones among them."""

import random

import pyarrow as pa

from orderflow.llm import periodic_runs

ODD = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "A a A a A a A a", "a b " * 300,
       "same text here", "same text here"]


def made_up(n, seed):
    draw, texts = random.Random(seed), []
    for _ in range(n):
        letters = "abcdefgh"[: draw.choice([1, 2, 3, 8])]
        words = [draw.choice(letters) for _ in range(draw.randint(0, 40))]
        if words and draw.random() < 0.5:
            period = words[: draw.randint(1, 6)]
            words += period * draw.randint(2, 7) + period[: draw.randint(0, len(period))] + [draw.choice("ab")] * 3
        texts.append(draw.choice([" ", "\n "]).join(words))
    return texts


def every_run(words):
    """(start, length, period) of all runs, by comparing the words at every distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            start, length = at, end + period - at
            if end > at and length >= max(6, 4 * period) and not any(
                all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)
            ):
                found.append((start, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repetitions(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def test_runs_equal_brute_force():
    texts = ODD + made_up(3000, seed=1)
    runs, collapsed = periodic_runs.search_column(pa.array(texts, pa.string()))
    for text, found, rest in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        words = (text or "").split()
        wanted = every_run(words)
        assert [tuple(r.values()) for r in found] == wanted, text
        assert rest == without_repetitions(words, wanted), text


def test_runs_across_small_steps(monkeypatch):
    """Trying few suffixes at a time changes nothing."""
    texts = pa.array(made_up(300, seed=2))
    whole = periodic_runs.search_column(texts)
    monkeypatch.setattr(periodic_runs, "TRIED", 3)
    assert periodic_runs.search_column(texts) == whole


def test_documents_keep_every_row(spark):
    rows = [(i // 2, t, 1) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int").repartition(3)
    found = periodic_runs.digests(periodic_runs.find_repetitions(docs)).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    assert (4, 1, 0, 600, 2, 300_000) in [r[:6] for r in found]
    assert [r[1:6] for r in found if r["doc_id"] == 0] == [(0, None, None, None, None)] * 2
    assert periodic_runs.digests(periodic_runs.find_repetitions(docs.limit(0))).count() == 0


def test_strongest_run_is_the_first_of_equals(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b x c d c d c d c d y e f g e f g e f g e f g")], "doc_id bigint, text string")
    row = periodic_runs.digests(periodic_runs.find_repetitions(docs)).first()
    assert row[1:6] == (3, 0, 8, 2, 4000)
