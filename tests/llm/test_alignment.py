"""Token alignment against a byte-by-byte version, on small made-up texts."""

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from subpulse.llm import alignment

TEXTS = [
    None, "", " ", "  two  spaces ", "one", "The cat sat on the mat, didn't it?", "The cat sat on the hat.", "Übermäßig 日本語 🙂 naïve\ttab\n\n\nend",
    "<|endoftext|> and <s> are plain </s>", "x" * 3000, " " * 12000 + "far", "\n" * 40 + "=-" * 50, "The cat sat on the mat, didn't it?", "▁ odd \x00 mark", "a▁b",
]


@pytest.fixture(scope="module")
def vocabularies():
    home = os.environ["TOKENIZER_DIR"]
    return f"{home}/byte_bpe_50k.json", f"{home}/piece_bpe_32k.model"


def by_byte(texts, byte_level, pieces):
    """What alignments returns, from the tokens that own each byte."""
    a_model, b_model = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_model.encode_special_tokens = True
    symbols = alignment.byte_symbols()
    found = []
    for text in texts:
        whole = f" {text or ''}".encode()
        a = [(i, bytes(symbols[c] for c in a_model.id_to_token(i))) for i in a_model.encode(whole.decode(), add_special_tokens=False).ids]
        b = [
            (i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
            for i in b_model.encode(text or "")
        ]
        if not text or any(b"".join(t for _, t in tokens) != whole for tokens in (a, b)):
            found.append((0, 0, 0, [], ""))
            continue
        owners = [[n for n, (_, t) in enumerate(tokens) for _ in t] for tokens in (a, b)]
        links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(*owners)))]
        groups, start = [], (0, 0)
        for at in range(len(whole)):
            now = tuple(o[at] + 1 for o in owners)
            if at + 1 == len(whole) or all(o[at + 1] != o[at] for o in owners):
                groups.append("|".join(",".join(str(i) for i, _ in tokens[s:e]) for tokens, s, e in zip((a, b), start, now)))
                start = now
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    documents = collections.Counter(pair for f in found for pair in set(f[3]))
    best = collections.defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    return [
        (i, *f[:3], len(f[3]), sum(documents[p] == best[p[0]] for p in f[3]), sum(documents[p] for p in f[3]), f[4])
        for i, f in enumerate(found)
    ]


@pytest.mark.parametrize("few", [1 << 20, 0])
def test_alignment_matches_a_byte_by_byte_version(spark, vocabularies, monkeypatch, few):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", few)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, a int, links int").repartition(3)
    got = sorted(tuple(r) for r in alignment.alignments(docs, *vocabularies).collect())
    assert got == by_byte(TEXTS, *vocabularies)
    assert sum(r[1] == 0 for r in got) < len(TEXTS) / 2


def test_forgetting_windows_changes_nothing(vocabularies, monkeypatch):
    contents = [open(path, "rb").read() for path in vocabularies]
    texts = [t.encode() for t in TEXTS if t]
    whole = [r[:5] for r in alignment.Aligner(*contents).align(texts)]
    monkeypatch.setattr(alignment, "REMEMBERED", 0)
    short = alignment.Aligner(*contents)
    assert [short.align([t])[0][:5] for t in texts] == whole


def test_empty_table_and_repeated_rows(spark, vocabularies):
    rows = spark.createDataFrame([(None, "same words"), (None, "same words")], "doc_id long, text string")
    assert alignment.alignments(rows.limit(0), *vocabularies).collect() == []
    one, two = alignment.alignments(rows, *vocabularies).collect()
    assert one == two and one.count_sum == 2 * one.n_links


def test_repeated_words_are_encoded_once(vocabularies, monkeypatch):
    aligner = alignment.Aligner(*(open(path, "rb").read() for path in vocabularies))
    encode, asked = aligner.a.encode, []
    monkeypatch.setattr(aligner.a, "encode", lambda texts: asked.extend([texts] if isinstance(texts, str) else texts) or encode(texts))
    one, many = aligner.align([b"the cat sat", b"the cat sat " * 50 + b"on the mat"])
    assert sorted(asked) == [" cat", " mat", " on", " sat", " the"]
    assert one[:2] == (3, 3) and many[0] == 153


def test_words_have_the_tokens_of_the_whole_text(vocabularies):
    aligner = alignment.Aligner(*(open(path, "rb").read() for path in vocabularies))
    parts = [" ", " ", "  ", "\n", "\t ", "\xa0", "　", "\x1c", "\x85", "a", "word", "'s", "É", "日本", "12", ".", "-=", "🙂", "<s>", "́"]
    pick = random.Random(5)
    for text in ("".join(pick.choices(parts, k=12)) for _ in range(3000)):
        words = aligner.words(text)
        assert " ".join(words) == text
        assert sum(aligner.a.encode([f" {w}" for w in words]), []) == aligner.a.encode([f" {text}"])[0]
        assert sum(aligner.b.encode(words), []) == aligner.b.encode([text])[0]


def test_vocabularies_with_tokens_across_words_get_whole_texts(vocabularies):
    contents = [open(path, "rb").read() for path in vocabularies]
    by_word, whole = alignment.Aligner(*contents), alignment.Aligner(*contents)
    whole._apart = False
    texts = [t.encode() for t in TEXTS if t]
    assert whole.words("two words") == ["two words"]
    assert [r[:5] for r in whole.align(texts)] == [r[:5] for r in by_word.align(texts)]
