"""Corpus operators against brute force, on small made-up texts with nulls, repeats, empty and long ones."""

import collections
import hashlib
import itertools
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from subpulse.llm import archives, decontamination, exact_dedup, language, licenses, mixing, passages, simhash, suffixes, tables, urls
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, place string, words string"


def made_up_texts():
    """Random words, one passage that many texts share, near and exact copies."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(400)]
    passage = " ".join(draw.choices(words, k=90))
    texts = [None, "", " \t\n ", "Ünï 12 — !", "one two", " ".join(draw.choices(words, k=9000))]
    for i in range(60):
        own = draw.choices(words, k=draw.randint(20, 300))
        texts.append(" ".join(own[:9]) + " " + passage + "\n" + " ".join(own[9:]) if i % 3 == 0 else "  ".join(own))
    changed = texts[7].split("  ")
    changed[40:41] = ["é"]
    return [*texts, texts[5], texts[7], texts[7], "  ".join(changed), passage * 2]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i if i else None, t, "en" if i % 2 else None, f"s{i % 4}" if i % 5 else None, "x", "y") for i, t in enumerate(made_up_texts())]
    folder = str(tmp_path_factory.mktemp("docs") / "t")
    spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


def texts_of(docs):
    return [(r.doc_id, (r.text or "")) for r in docs.collect()]


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_repeated_passages_match_brute_force(docs):
    rows = [(i, t.encode().split()) for i, t in texts_of(docs)]
    count = collections.Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for id_, words in rows:
        gone = {j for i in range(len(words) - 34) if count[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((id_, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert in_order(passages.without_repeated_passages(docs).collect()) == in_order(want)


def test_repeated_strings_match_brute_force(docs):
    rows = [(i, t.encode()) for i, t in texts_of(docs)]
    count = collections.Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
    want = []
    for id_, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if count[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((id_, len(text), sum(gone), sum(1 for run in bytes(gone).split(b"\0") if run), kept.hex()))
    got = suffixes.without_repeated_strings(docs).withColumn("kept", F.lower(F.hex("kept"))).collect()
    assert in_order(got) == in_order(want)


def test_repeated_strings_when_read_settings_change_before_the_result_runs(spark, docs):
    want = in_order(suffixes.without_repeated_strings(docs).collect())
    assert sum(row[2] for row in want) > 0
    later = suffixes.without_repeated_strings(docs)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = in_order(later.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == want


def test_exact_copies_also_when_tables_spill(docs):
    groups = collections.defaultdict(list)
    for id_, text in texts_of(docs):
        groups[text].append(id_)
    want = [(i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids]
    for limit in (exact_dedup.TABLE_BYTES, 5000):
        got = exact_dedup.copy_groups(docs, table_bytes=limit).collect()
        assert in_order((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == in_order(want)
        assert sum(r.kept for r in got) == len(groups)


def test_covering_masks_leave_out_any_three_bits():
    draw = random.Random(1)
    for stride in (1, 7):
        masks = simhash.covering_masks(3, stride)
        assert all(any(not m & sum(1 << b for b in bits) for m in masks) for bits in (draw.sample(range(64), 3) for _ in range(3000)))


def test_near_copies_match_all_pairs(docs):
    rows = [(i, simhash.fingerprint(t.encode())) for i, t in texts_of(docs)]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = [(id_, f"{p:016x}", least[group[i]]) for i, (id_, p) in enumerate(rows)]
    assert in_order(simhash.near_copies(docs).collect()) == in_order(want)


def test_benchmark_windows_and_short_items(spark, docs):
    shared = made_up_texts()[6].split()
    items = spark.createDataFrame([(1, " ".join(shared[12:40])), (2, "One, two"), (3, ""), (None, None)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert (got[4].n_hit, got[4].items) == (2, ["2"])
    assert (got[6].n_hit, got[6].items) == (28, ["1"])
    assert (got[5].n_hit, got[5].items) == (0, [])
    assert got[1].n_words == 0


def test_benchmark_hits_match_brute_force(spark, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))

    texts = made_up_texts()
    # Parts of documents, one word of the last part changed, and items shorter than a window.
    parts = [" ".join(texts[i].split()[a : a + n]) for i, a, n in ((6, 3, 40), (8, 10, 12), (5, 8000, 500), (9, 0, 9), (10, 5, 10))]
    items = dict(enumerate([*parts, " ".join(texts[11].split()[:15]).replace(texts[11].split()[7], "zzz"), "one", ""]))
    windows = {i: {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} for i, t in items.items() if (w := words(t))}
    want = []
    for id_, text in texts_of(docs):
        own, hit, found = words(text), set(), set()
        for item, patterns in windows.items():
            for pattern in patterns:
                for k in range(len(own) - len(pattern) + 1):
                    if own[k] == pattern[0] and tuple(own[k : k + len(pattern)]) == pattern:
                        hit.update(range(k, k + len(pattern)))
                        found.add(str(item))
        want.append((id_, len(own), len(hit), sorted(found)))
    got = decontamination.contamination(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert in_order(got.collect()) == in_order(want)
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert kept.columns == docs.columns and in_order(r.doc_id for r in kept.select(F.struct("doc_id").alias("doc_id")).collect()) == in_order((w[0],) for w in want if not w[2])


def test_license_phrases_and_reworded_notice(spark):
    notice = next(iter(licenses.NOTICES)).replace("compliance", "line")
    rows = [(1, "CC BY 4.0, all rights reserved. CC-BY"), (2, f"x {notice} y"), (3, None), (4, "general license public")]
    got = {r.doc_id: r for r in licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 0, 7, ["cc-by", "reserved"])
    assert (got[2].n_base, got[2].labels) == (0, ["apache"])
    assert (got[3].labels, got[3].score, got[4].labels) == ([], 0.0, [])


def test_shortened_and_shuffled_notices_match_brute_force(spark):
    draw = random.Random(6)
    fillers = ["alpha", "beta", "the", "of", "software", "license", "free", "public"]
    texts = []
    for notice in licenses.NOTICES:
        words = notice.split()
        for missing in range(6):
            cut = words[: len(words) - missing], words[missing:], draw.sample(words, len(words) - missing)
            texts += [" ".join(part) for own in cut for part in (own, [*draw.choices(fillers, k=5), *own], [*own, *draw.choices(fillers, k=5)])]
        for _ in range(5):
            mixed = list(words)
            for _ in range(draw.randint(1, 8)):
                mixed.insert(draw.randrange(len(mixed)), draw.choice(fillers))
            texts.append(" ".join(mixed))
    want = []
    for i, text in enumerate(texts):
        own, found = text.split(), {}
        for notice, label in licenses.NOTICES.items():
            words = notice.split()
            share = max(len(set(words) & set(own[k : k + len(words)])) / len(set(words)) for k in range(len(own)))
            if share >= 0.8:
                found[label] = share
        want.append((i, sorted(found), max(found.values(), default=0.0)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licenses.license_labels(docs, base={}, names={}).select("doc_id", "labels", "score")
    assert in_order(got.collect()) == in_order(want)
    assert 0 < sum(not w[1] for w in want) < len(want)


def test_url_rules_and_trees(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([None, "no scheme", "http://A.example.ORG/es/1?x", "https://b.example.org/en/12", "http://c.org", "http://x.com/de/1", "http://y.net/q"])], "page_id int, url string")
    got = {r.page_id: r for r in urls.judged(pages, urls.REPORT_RULES).collect()}
    assert [(got[i].host, got[i].rule) for i in range(6)] == [
        ("", None), ("", None), ("a.example.org", "example.org/es/"), ("b.example.org", "example.org/en/1"), ("c.org", None), ("x.com", "com/de/")
    ]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_archives_round_trip(spark, scratch_dir):
    large = "<p>é\r\n\r\nWARC/1.1</p>" * 90
    rows = [(1, "http://b.a/x", large), (2, "http://a.a/", large), (3, None, None), (4, "http://a.a/\r\n", "s"), (5, "http://a.a/", "s"), (None, "u", large)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(pages, f"{scratch_dir}/w", "page_id", F.col("url"), F.col("html"), F.timestamp_seconds(F.lit(0)))
    got = archives.capture_index(spark, f"{scratch_dir}/w").collect()
    assert [r[:3] for r in got] == sorted(r[:3] for r in got)
    by_id = {r.record_id.split(":")[2]: r for r in got}
    assert {i for i, r in by_id.items() if r.record_type == "revisit"} == {"1", ""}
    assert by_id["1"].refers_to == by_id["2"].record_id and by_id["1"].payload_bytes == len(large.encode())


@pytest.mark.parametrize("runs", [0, 1, 2, 7])
def test_loser_tree_merges_runs(runs):
    draw = random.Random(runs)
    parts = [sorted((draw.randint(0, 9), i, j) for j in range(draw.randint(0, 9))) for i in range(runs)]
    assert list(archives.merged([iter(p) for p in parts])) == sorted(x for p in parts for x in p)


def test_mixture_meets_targets(docs):
    got = mixing.mixture(docs).collect()
    assert len(got) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in got)
    assert in_order(got) == in_order(mixing.mixture(docs).collect())
    total = sum(r.size for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * total)


def test_word_probabilities_match_all_paths():
    draw = np.random.default_rng(5)
    lengths, transitions = np.array([1, 5, 3]), draw.normal(size=(3, 3))
    emissions = draw.normal(size=(lengths.sum(), 3))
    want, start = np.zeros((lengths.sum(), 3)), 0
    for n in lengths:
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(emissions[start + i, x] for i, x in enumerate(path)) + sum(transitions[a, b] for a, b in itertools.pairwise(path)))
            for i, x in enumerate(path):
                want[start + i, x] += weight
        start += n
    assert np.allclose(language.marginals(emissions, lengths, transitions), want / want.sum(1, keepdims=True))


def test_runs_of_a_text_that_switches_languages(spark):
    english, german = "the cat and the dog were there with the old man", "der hund und die katze waren da mit dem alten mann"
    chain = language.fit([(english, "en"), (german, "de")] * 60)
    texts = spark.createDataFrame([(1, f"{english}, {german}!"), (2, "12 ?"), (3, None)], "doc_id int, text string")
    got = {r.doc_id: [tuple(run) for run in r.runs] for r in language.language_runs(texts, chain).collect()}
    assert got == {1: [("en", 11), ("de", 11)], 2: [], 3: []}


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    known = language.identify(docs).join(docs.select("doc_id", "lang", "text"), "doc_id").where("held_out and lang is not null and text rlike '[a-z]'")
    right, total = known.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right / total > 0.9


def test_trees_judge_urls_without_a_rule(spark):
    # Made-up addresses: blocked hosts have long paths full of digits.
    rows = [f"http://h{i}.{'bad' if i % 2 else 'good'}/{'9' * 20 if i % 2 else 'page'}{i}" for i in range(400)]
    rows += [f"http://new{i}.net/{'9' * 20 if i % 2 else 'page'}{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string").withColumn("host", F.lit("clash"))
    got = urls.judged(pages, {"bad/": "block", "good/": "allow"}).where("rule is null").collect()
    assert len(got) == 50 and all((r.verdict == "block") == (r.page_id % 2 == 1) for r in got)


def test_shares_of_domains_count_all_judged_urls(spark):
    # Made-up addresses that differ only in their domain; most are of the first two.
    rules = {f"{name}.com/r": verdict for pair in ("ab", "de", "fg") for name, verdict in ((pair, "allow"), (pair[::-1], "block"))}
    rows = [f"http://{rule}{k}" for i, rule in enumerate(rules) for k in range(100, 400 if i < 2 else 104)]
    rows += [f"http://{rule[:-1]}u{k}" for rule in rules for k in range(100, 103)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")
    got = urls.judged(pages, rules, sample=40).where("rule is null").collect()
    assert len(got) == 18 and all(r.verdict == rules[f"{r.host}/r"] for r in got)


def test_frequent_urls_do_not_fill_the_sample(spark):
    # Made-up addresses: two that are repeated many times, and new ones like either of them.
    rows = ["http://h.good/page"] * 300 + [f"http://h.bad/{'9' * 20}"] * 300
    rows += [f"http://new.net/{'9' * 20 if i % 2 else 'page'}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")
    got = urls.judged(pages, {"bad/": "block", "good/": "allow"}, sample=100).where("rule is null").collect()
    assert len(got) == 20 and all((r.verdict == "block") == (r.page_id % 2 == 1) for r in got)


def test_documents_in_several_languages_are_kept(spark, scratch_dir):
    draw = random.Random(2)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst"}

    def text(language):
        return " ".join("".join(draw.choices(letters[language], k=5)) for _ in range(60))

    rows = [(i, text(x), x) for i, x in enumerate([*letters] * 30)]
    rows += [(200, " ".join(map(text, letters)), None), (201, "12 ?", None), (202, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/t")
    docs = spark.read.parquet(f"{scratch_dir}/t")
    assert {r.doc_id for r in language.keep_identified(docs).collect()} == {*range(120), 200}

    docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(f"{scratch_dir}/unlabelled")
    unlabelled = spark.read.parquet(f"{scratch_dir}/unlabelled")
    assert {r.doc_id for r in language.keep_identified(unlabelled).collect()} == {*range(120), 200}


def test_places_stay_when_the_number_of_cores_changes(spark, scratch_dir):
    spark.range(600).repartition(12).write.parquet(f"{scratch_dir}/t")
    stored = spark.read.parquet(f"{scratch_dir}/t")
    before = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    found = []
    for cores in (2, 7):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
        found.append(in_order(stored.select("id", tables.row_place(stored)).collect()))
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism") if before is None else spark.conf.set("spark.sql.leafNodeDefaultParallelism", before)
    assert found[0] == found[1]


def test_a_mix_can_be_mixed_again(docs):
    again = mixing.mixed(mixing.mixed(docs))
    assert again.columns == [*docs.columns, "epoch"] and again.count() > 0


@pytest.mark.parametrize("operator", [
    passages.without_repeated_passages, suffixes.without_repeated_strings, exact_dedup.copy_groups, simhash.near_copies,
    licenses.license_labels, mixing.mixture, language.identify, exact_dedup.drop_copies, simhash.drop_near_copies, mixing.mixed,
])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_trees_judge_new_hosts_by_features_that_are_often_right(spark):
    """3,400 made-up hosts with one URL each; digits in a URL tell the verdict in nine of ten cases."""
    draw = random.Random(8)
    rows, right = [], {}
    for i in range(3400):
        digits = i % 2 == 0
        blocked = digits != (draw.random() < 0.1)
        tail = "".join(draw.choices("0123456789" if digits else "abcdefghij", k=12))
        rows.append((i, f"http://{''.join(draw.choices('klmnopqrst', k=9))}.com/{'zzz' if i < 400 else 'xxx' if blocked else 'yyy'}/{tail}"))
        right[i] = "block" if digits else "allow"
    pages = spark.createDataFrame(rows, "page_id int, url string")
    got = urls.judged(pages, {"com/xxx": "block", "com/yyy": "allow"}).where("rule is null").collect()
    assert len(got) == 400
    assert sum(r.verdict == right[r.page_id] for r in got) >= 0.95 * 400


def test_many_small_archives_are_all_read(spark, scratch_dir):
    pages = spark.range(95).select("id", F.concat(F.lit("http://a.org/"), "id").alias("url"), F.repeat(F.lit("x"), F.col("id").cast("int") * 30).alias("html"))
    pages.coalesce(2).write.parquet(f"{scratch_dir}/pages")
    pages = spark.read.parquet(f"{scratch_dir}/pages")
    archives.write_archives(pages, f"{scratch_dir}/w", "id", F.col("url"), F.col("html"), F.timestamp_seconds("id"), most_records=10)
    got = archives.capture_index(spark, f"{scratch_dir}/w")
    assert got.select("archive").distinct().count() >= 10
    assert sorted(r.payload_bytes for r in got.collect()) == [30 * i for i in range(95)]
