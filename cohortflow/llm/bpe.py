"""BPE token ids by dynamic programming over prefixes, and their decoding.

The encoding of a word's prefix ends in exactly one token. It is found among
the vocabulary's tokens that end there (an automaton finds them all in one
pass) as the one that is compatible with the last token of the prefix before
it: merging the two tokens' symbols together must leave the border between
them in place. Following the last tokens back from the end gives the ids,
in time proportional to the word's length.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.packing import byte_characters

#: Words and pairs remembered by a worker.
CACHED = 400_000
#: Stands for the end of a word in the automaton's text; no byte maps to it.
END = "￿"


class Chunks(dict):
    """Remembers the ids of texts between spaces."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = self.encode(chunk)
        return ids


class PrefixEncoder:
    """Encodes and decodes like the tokenizer stored in a JSON file.

    It takes files of the kind ``word_bpe``: NFC and lower case, words found
    by a pattern, byte-level symbols and a suffix that marks a word's end.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, byte_level = spec["pre_tokenizer"]["pretokenizers"]
        if (steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not split["invert"]
                or byte_level["add_prefix_space"] or byte_level["use_regex"] or spec["decoder"] is not None):
            raise ValueError(f"{path} describes another kind of tokenizer")
        self.symbol = {b: c for c, b in byte_characters().items()}
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        suffix = model["end_of_word_suffix"]
        vocab = {t: n for t, n in model["vocab"].items() if t not in self.special}
        self.text_of = {n: t for t, n in (vocab | self.special).items()}
        # For a merged token: when it arises, and of which two tokens.
        self.rank = {n: -1 for n in vocab.values()}
        self.parts, self.merge = {}, {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.merge[pair] = rank
            if whole not in self.parts:
                self.rank[whole], self.parts[whole] = rank, pair
        self.tokens = ahocorasick.Automaton()
        for token, n in vocab.items():
            ends = token.endswith(suffix)
            symbols = token[:-len(suffix)] if ends else token
            self.tokens.add_word(symbols + END * ends, (n, len(symbols)))
        self.tokens.make_automaton()
        self.known_words: dict[str, bytes] = {}
        self.chunks = Chunks(self.encode_chunk)
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between the two tokens in place.

        Goes back through the tokens that stood beside the border, latest
        first. Two that stood there together must not have a merge that comes
        before each was merged away from the border; of equal merges the one
        further left comes first.
        """
        a, b, a_ends, b_ends, never = left, right, float("inf"), float("inf"), float("inf")
        while True:
            rank = self.merge.get((a, b), never)
            if rank < a_ends and rank <= b_ends and rank != never:
                found = False
                break
            if self.rank[a] == self.rank[b] == -1:
                found = True
                break
            if self.rank[a] > self.rank[b]:
                a_ends, a = self.rank[a], self.parts[a][1]
            else:
                b_ends, b = self.rank[b], self.parts[b][0]
        if len(self.known_pairs) > CACHED:
            self.known_pairs.clear()
        self.known_pairs[left, right] = found
        return found

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, as little-endian 32-bit bytes."""
        symbols = "".join(map(self.symbol.__getitem__, word.encode()))
        n = len(symbols)
        last, length_of = [0] * (n + 1), [0] * (n + 1)  # the last token of each prefix
        known = self.known_pairs
        for at, (token, length) in self.tokens.iter(symbols + END):
            end = at + 1
            if end >= n:
                # The last symbol and the word's end are one: a token reaches
                # it only together with the end.
                if end == n:
                    continue
                end = n
            if length_of[end]:
                continue
            begin = end - length
            if begin:
                pair = last[begin], token
                fits = known.get(pair)
                if not (self.compatible(*pair) if fits is None else fits):
                    continue
            last[end], length_of[end] = token, length
        ids = []
        while n:
            ids.append(last[n])
            n -= length_of[n]
        return array("I", ids[::-1]).tobytes()

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without spaces."""
        if chunk.isascii() and chunk.isalpha():
            return self.word(chunk.lower())
        if not any(s in chunk for s in self.special):
            return self.encode_plain(chunk)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self.encode_plain(part)
                        for part in self.cut_special.split(chunk))

    def encode_plain(self, text: str) -> bytes:
        # Each letter by itself: whole strings lower a final sigma differently.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.word, self.words.findall(text)))

    def word(self, word: str) -> bytes:
        ids = self.known_words.get(word)
        if ids is None:
            if len(self.known_words) > CACHED:
                self.known_words.clear()
            ids = self.known_words[word] = self.encode_word(word)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian 32-bit bytes."""
        if len(self.chunks) > CACHED:
            self.chunks.clear()
        return b"".join(map(self.chunks.__getitem__, text.split(" ")))

    def decode(self, ids: bytes) -> str:
        """The tokens' own texts, joined by spaces, as the file has no decoder."""
        return " ".join(map(self.text_of.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def prefix_encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(path)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text (null: an empty one).

    Repeated rows each get a row; columns other than ``doc_id`` and ``text``
    are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(tokenizer)
        for batch in batches:
            ids = [memoryview(encoder.encode(t.as_py() or "")).cast("I") for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every whole text.

    Encodes and decodes each text in the same task, so that only digests
    leave it. Nulls, repeats and other columns are treated as by
    :func:`encode_documents`.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = prefix_encoder(tokenizer)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch["text"]:
                ids = coder.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                   pa.array(of_text, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
