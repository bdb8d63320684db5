"""Divergence of sources against a plain count of every term, on small made-up texts."""

import collections
import random
import re

import pytest

from subpulse.llm import divergence


def plain(rows, least=10, top=10):
    """The report from dictionaries of exact whole numbers."""
    counts, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        shares = {}
        for name, c in [*groups.items(), (None, sum(groups.values(), collections.Counter()))]:
            total = sum(c[t] for t in kept)
            shares[name] = {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def ranked(source, part, values, most):
            order = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:most]
            found.extend((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s in groups:
            ranked(s, "pair", [(o, sum(apart(shares[s][t], shares[o][t]) for t in kept)) for o in groups if o != s], None)
            above = [t for t in kept if groups[s][t] and shares[s][t] > shares[None][t]]
            ranked(s, "term", [(t, apart(shares[s][t], shares[None][t])) for t in above], top)
    return sorted(found)


def made_up_rows():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdéß中", k=draw.randint(1, 4))) for _ in range(300)]
    rows = [(None, None, None), ("", "en", "s9"), ("rare words only", "xx", "a"), ("", "xx", "b"), ("12 - 34", "xx", None), ("one", "yy", "only")]
    for i in range(500):
        some = words[i % 7 * 20 :]
        text = draw.choice([" ", ", ", "1"]).join(draw.choices(some, k=draw.randint(0, 60)))
        rows.append((text.upper() if i % 11 == 0 else text, ["en", "de", None][i % 3], f"s{min(i % 9, 4)}"))
    return [*rows, *rows[10:14], ("a " * 200_000 + "b", "en", "s1")]


@pytest.mark.parametrize("numbered, held", [(1 << 12, 1 << 18), (16, 50)])
def test_divergence_matches_plain_counts(spark, monkeypatch, numbered, held):
    monkeypatch.setattr(divergence, "NUMBERED", numbered)
    monkeypatch.setattr(divergence, "HELD", held)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string").repartition(3)
    got = sorted(tuple(r) for r in divergence.divergence(docs).collect())
    assert got == plain(rows)


def test_shares_stay_exact_for_very_large_counts(spark):
    n, total, terms = 10**13 + 7, 3 * 10**15 + 1, 10**6
    row = spark.range(1).select(divergence.share(*[divergence.F.lit(x) for x in (n, total, terms)]).alias("p")).first()
    assert row.p == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_empty_table(spark):
    assert divergence.divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
