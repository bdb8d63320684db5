"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as tokens of the other.

No token of either tokenizer reaches over the end of a word to the space after it.  So the tokens of a word, and what
they share, are the same wherever it stands, and each distinct word is encoded and aligned once per worker and looked
up from then on.  Vocabularies that do have such tokens get the whole text as one word.

How well two tokens fit is a matter of the whole corpus: the number of documents in which they overlap.  These counts
go to every task if they are few, and through a shuffle otherwise.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from subpulse.llm.tables import shared_folder, table, text_slices

#: How byte-level vocabularies of this kind cut a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens of the words that a worker remembers before it starts afresh.
REMEMBERED = 1 << 21
#: Text bytes whose tokens a worker holds at a time.
SLICE_BYTES = 1 << 20
#: Token pairs whose counts are sent to every task; more are joined through a shuffle.
BROADCAST_PAIRS = 1 << 20

ENDLESS_SPACE = re.compile(r"\s{10000}")
#: Where a text is cut into words: at every space, unless white space stands together.
WORD_END, WIDE_SPACE = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s\s")
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
NO_TOKENS = 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, with the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE vocabulary: token ids of texts, and the bytes of each id."""

    def __init__(self, vocabulary: bytes):
        text = vocabulary.decode("utf-8")
        model = json.loads(text)["model"]
        ids, symbols = model["vocab"], byte_symbols()
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, id_ in ids.items():
            self.tokens[id_] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode("utf-8")
        self._plain = Tokenizer.from_str(text)
        self._plain.encode_special_tokens = True
        merged = [ids[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in model["merges"]]
        # Where merges are numbered in the order they apply, ids serve as ranks, and a faster encoder gives the same ids.
        ranked = merged == list(range(256, 256 + len(merged)))
        ranks = {self.tokens[i]: i for i in range(256 + len(merged))}
        self._fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if ranked else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        fast, plain = self._fast and self._fast.encode_ordinary, self._plain.encode
        # Very long runs of white space are beyond the faster encoder's pattern search.
        return [
            fast(t) if fast and (len(t) < 10000 or not ENDLESS_SPACE.search(t)) else plain(t, add_special_tokens=False).ids for t in texts
        ]


class Pieces:
    """A SentencePiece vocabulary: token ids of texts, and the bytes of each id."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = enumerate(self._model.id_to_piece(list(range(self._model.get_piece_size()))))
        self.tokens = [bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace("\u2581", " ").encode("utf-8") for i, name in names]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many each list has."""
    return np.array(list(chain.from_iterable(ids)), np.int64), np.array(list(map(len, ids)), np.int64)


class Aligner:
    """Aligns texts in one worker and remembers the words it has seen."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a, self.b = ByteLevel(byte_level), Pieces(pieces)
        self._sizes = [np.array([len(t) for t in v.tokens]) for v in (self.a, self.b)]
        # Every id as text inside a group and at the end of its part of the group.
        self._names = [f"{i}{end}".encode("ascii") for v, ends in ((self.a, ",|"), (self.b, ",;")) for i in range(len(v.tokens)) for end in ends]
        self._apart = not any(re.search(r"\S ", t.decode("utf-8", "replace")) for v in (self.a, self.b) for t in v.tokens)
        self._seen: dict[str, tuple[int, int, bytes, bytes]] = {}
        self._held = 0

    def words(self, text: str) -> list[str]:
        """The text cut at single spaces inside it; the tokens of each word are those it has in the text."""
        if not text or not self._apart:
            return [text] if text else []
        return WORD_END.split(text) if text != text.strip(" ") or WIDE_SPACE.search(text) else text.split(" ")

    def learn(self, words: list[str]) -> None:
        """Remember, for each word, its numbers of tokens in a and b, its groups as text and its links as packed numbers.

        Words that a vocabulary does not give back byte by byte are remembered without tokens.
        """
        spaced = [f" {w}" for w in words]
        a, b = self.a.encode(spaced), self.b.encode(words)
        if not self.spelled(spaced, a, b):
            right = [self.spelled([s], [i], [j]) for s, i, j in zip(spaced, a, b)]
            self._seen.update((w, (0, 0, b"", b"")) for w, r in zip(words, right) if not r)
            words, a, b = (list(compress(x, right)) for x in (words, a, b))
        if words:
            (a, n_a), (b, n_b) = flat(a), flat(b)
            self._seen.update(zip(words, zip(n_a.tolist(), n_b.tolist(), *self.align_words(a, b, n_a, n_b))))
            self._held += len(a) + len(b)

    def spelled(self, spaced: list[str], *found: list[list[int]]) -> bool:
        """Whether the tokens found in each vocabulary give back every one of the words, with the space before it."""
        whole = [s.encode("utf-8") for s in spaced]
        joined, ends = b"".join(whole), np.cumsum([len(w) for w in whole])
        for vocabulary, sizes, ids in zip((self.a, self.b), self._sizes, found):
            tokens, n = flat(ids)
            if b"".join(map(vocabulary.tokens.__getitem__, tokens.tolist())) != joined:
                return False
            if not np.array_equal(np.append(0, np.cumsum(sizes[tokens]))[np.cumsum(n)], ends):
                return False
        return True

    def align_words(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """For words with n_a of the tokens a and n_b of the tokens b each: groups between shared ends as text, and pairs that overlap."""
        end_a, end_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        # Between two neighbouring ends, one token of each covers the text.
        ends = np.sort(np.append(end_a, end_b), kind="stable")
        ends = ends[np.append(True, ends[1:] != ends[:-1])]
        pairs = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        last_a, last_b = end_b[np.searchsorted(end_b, end_a)] == end_a, end_a[np.searchsorted(end_a, end_b)] == end_b
        groups_a, groups_b = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)
        # Groups in order, each with the tokens of a before those of b.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(groups_b[:-1], np.diff(groups_a))] = 2 * a + last_a
        order[np.arange(len(b)) + np.repeat(groups_a[1:], np.diff(groups_b))] = 2 * (b + len(self.a.tokens)) + last_b
        names, packed = list(map(self._names.__getitem__, order.tolist())), pairs.tobytes()
        to_name = [0, *np.cumsum(n_a + n_b).tolist()]
        to_pair = [0, *(8 * np.searchsorted(ends, end_a[np.cumsum(n_a) - 1], "right")).tolist()]
        return [b"".join(names[i:j]) for i, j in pairwise(to_name)], [packed[i:j] for i, j in pairwise(to_pair)]

    def align(self, texts: list[bytes]) -> list[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: numbers of tokens of a and of b, groups and links, digest of the groups, distinct links and how often each occurs."""
        if self._held > REMEMBERED:
            self._seen.clear()
            self._held = 0
        cut = [self.words(text.decode("utf-8")) for text in texts]
        self.learn(list(set().union(*cut).difference(self._seen)))
        found = []
        for words in cut:
            n_a, n_b, groups, packed = zip(*map(self._seen.__getitem__, words)) if words else [(0,)] * 4
            if not all(n_a):
                found.append(NO_TOKENS)
                continue
            text, links = b"".join(groups)[:-1], np.frombuffer(b"".join(packed), np.int64)
            counts = sum(n_a), sum(n_b), text.count(b"|"), len(links)
            found.append((*counts, hashlib.sha256(text).hexdigest(), *np.unique(links, return_counts=True)))
        return found


@lru_cache(maxsize=1)
def worker_aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """The aligner of this worker, which serves all its tasks with these vocabularies."""
    return Aligner(byte_level, pieces)


def aligned_texts(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, n_a, n_b, n_groups, n_links, groups_sha256 and links (a, b, times n) of every whole text.

    byte_level and pieces are the paths of the vocabulary files; tasks get their contents.
    """
    contents = Path(byte_level).read_bytes(), Path(pieces).read_bytes()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = T.StructType([
        T.StructField("id", rows.schema["id"].dataType),
        *[T.StructField(name, T.LongType()) for name in NUMBERS],
        T.StructField("groups_sha256", T.StringType()),
        T.StructField("links", T._parse_datatype_string("array<struct<a:int,b:int,n:int>>")),
    ])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(*contents)
        for batch in batches:
            for start, texts in text_slices(batch, limit=SLICE_BYTES):
                *numbers, digests, pairs, times = zip(*aligner.align(texts))
                ends = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
                pairs, times = np.concatenate(pairs), np.concatenate(times)
                links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs, times)], ["a", "b", "n"])
                columns = [*[pa.array(n, pa.int64()) for n in numbers], pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(ends), links)]
                yield pa.record_batch([batch.column("id").slice(start, len(texts)), *columns], [f.name for f in kind])

    return rows.mapInArrow(of, kind)


def token_fit(links: DataFrame) -> DataFrame:
    """a, b, documents and best for links (a, b), one row per document and pair of tokens.

    documents: how many documents hold the pair; best: no other b overlaps a in more documents.
    """
    pairs = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def alignments(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two vocabularies share the text of every document.

    Returns the id column, n_a and n_b (tokens of each), n_groups (groups of tokens between ends that both share),
    n_links (pairs of tokens that overlap), n_best (links to the token that most documents link to the same a),
    count_sum (over the links, the documents that hold the pair) and groups_sha256.  The byte-level vocabulary encodes
    the text after a space, as the other one adds a space itself.

    Texts that are null or empty, or that a vocabulary does not give back byte by byte, have no tokens: zeros and an
    empty digest.  Repeated rows stay and count as documents of their own.  Extra columns are ignored.
    """
    spark = docs.sparkSession
    written = f"{shared_folder(spark)}/links-{uuid.uuid4().hex}"
    aligned_texts(docs, byte_level, pieces, id_column, text_column).write.option("compression", "zstd").parquet(f"{written}/texts")
    texts = spark.read.parquet(f"{written}/texts")
    token_fit(texts.select(F.explode("links").alias("l")).select("l.a", "l.b")).write.parquet(f"{written}/pairs")
    fit = spark.read.parquet(f"{written}/pairs")
    few = fit.count() <= BROADCAST_PAIRS
    rows = texts.withColumn("place", F.monotonically_increasing_id())
    each = rows.select("place", "id", *NUMBERS, "groups_sha256", F.explode_outer("links").alias("l")).select("*", "l.a", "l.b", "l.n")
    return (
        each.join(F.broadcast(fit) if few else fit, ["a", "b"], "left")
        .groupBy("place", "id", *NUMBERS, "groups_sha256")
        .agg(
            F.coalesce(F.sum(F.when(F.col("best"), F.col("n").cast("long"))), F.lit(0)).alias("n_best"),
            F.coalesce(F.sum(F.col("n") * F.col("documents")), F.lit(0)).alias("count_sum"),
        )
        .select(F.col("id").alias(id_column), *NUMBERS, "n_best", "count_sum", "groups_sha256")
    )


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of every row of the `documents` table.

    tokenizers is the folder of the vocabulary files byte_bpe_50k.json and piece_bpe_32k.model; the environment
    variable TOKENIZER_DIR names it by default.
    """
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignments(table(spark, folder, "documents"), f"{home}/byte_bpe_50k.json", f"{home}/piece_bpe_32k.model")
