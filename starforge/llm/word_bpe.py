"""Byte-pair encoding of distinct words along a trie of their prefixes.

Merging pairs by rank splits a word in such a way that any two neighbouring tokens, encoded
alone, stay as they are, and only one split has this property. The last token of every prefix
therefore fixes the prefix's whole encoding: it is the token that ends there and fits the last
token of what precedes it. New words are put in a trie and walked depth first, so the last
tokens of a prefix that many words share are found once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from starforge.llm.words import plain, read_documents, text_slices

BYTES_AT_ONCE = 1 << 20  # of text whose words are held together; a longer text comes alone
MAX_KNOWN_BYTES = 1 << 26  # that a Python worker's encodings may take before only those in use are carried on
ENTRY_BYTES = 130  # of Python objects for one encoding, besides its text
MAX_PAIRS = 200_000  # of tokens that a Python worker remembers as fitting or not
MAX_DEPTH = 100  # characters of a word whose prefixes are looked up by recursion
END = "</w>"
NEVER = 1 << 60  # above all ranks
VISIBLE = re.compile(rb"[!-~]+").fullmatch


class WordEncoder:
    """Encodes white-space separated pieces of text as the tokenizer file says."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {t: b"%d" % i for t, i in self.vocab.items()}
        self.tokens = {b"%d" % i: t.encode() for t, i in (self.vocab | self.special).items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ascii_words = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9") + "|\n").findall
        self.longest = max(map(len, self.vocab))
        self.fitting: dict[tuple[str, str], bool] = {}
        self._learn_tokens()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[bytes, bytes] = {}
        self.known_bytes = 0
        self.older_words, self.older_pieces = self.words, self.pieces

    def forget(self) -> None:
        """Keep memory bounded: once the encodings take too much, only those still looked up are carried on."""
        if self.known_bytes > MAX_KNOWN_BYTES:
            self.older_words, self.older_pieces = self.words, self.pieces
            self.words, self.pieces, self.known_bytes = {}, {}, 0
        if len(self.fitting) > MAX_PAIRS:
            self.fitting = {}

    def _recall(self, wanted: set, known: dict, older: dict) -> set:
        """The members of ``wanted`` that are in neither table; what only ``older`` holds is added to ``known``."""
        new = wanted.difference(known)
        missing = new.difference(older)  # looks up the new ones; an intersection would walk through all of ``older``
        again = new - missing
        known.update(zip(again, map(older.__getitem__, again)))
        self._count(again, known)
        return missing

    def _count(self, added: set, known: dict) -> None:
        self.known_bytes += sum(map(len, added)) + sum([len(known[k]) for k in added]) + ENTRY_BYTES * len(added)

    def _learn_tokens(self) -> None:
        """Fill ``self.made``: the last merge of every token that stays whole when encoded alone."""
        self.made = {t: (-1, "", "") for t in self.vocab if len(t.removesuffix(END) or t) == 1}
        for (left, right), rank in self.ranks.items():
            if left in self.made and right in self.made and left + right not in self.made and self.apart(left, right, rank):
                self.made[left + right] = rank, left, right

    def apart(self, left: str, right: str, before: int = NEVER) -> bool:
        """Whether no merge ranked below ``before`` joins the ends of two tokens that follow each other.

        Undoes the merges of both tokens, latest first. At each step the two symbols at the border
        would have joined if their merge came before the one just undone.
        """
        while self.ranks.get((left, right), NEVER) >= before:
            (a, _, inner), (b, outer, _) = self.made[left], self.made[right]
            if a > b:
                left, before = inner, a
            elif b >= 0:
                right, before = outer, b + 1  # of equal pairs, the leftmost merges first
            else:
                return True
        return False

    def last_token(self, word: str, n: int, lasts: list[str | None], end: str = "") -> str:
        """The last token of ``word``'s first ``n`` characters; ``lasts`` keeps those of shorter prefixes once they are needed."""
        made, fitting = self.made, self.fitting
        for at in range(n - self.longest if n > self.longest else 0, n):
            token = word[at:n] + end
            if token in made:
                if not at:
                    return token
                before = lasts[at]
                if before is None:
                    before = lasts[at] = self.last_token(word, at, lasts)
                pair = before, token
                fits = fitting.get(pair)
                if fits is None:
                    fits = fitting[pair] = self.apart(*pair)
                if fits:
                    return token
        raise ValueError(f"no token of the vocabulary ends {word[:n]!r}")

    def encode_words(self, words: set[str]) -> None:
        """Add the encodings of ``words`` to ``self.words``. Sorted words visit their trie depth first."""
        before, lasts = "", [""]
        words = self._recall(words, self.words, self.older_words)
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word[:-1])))
            lasts[shared + 1:] = [None] * (len(word) - shared - 1)
            if len(word) > MAX_DEPTH:  # shortest prefixes first, so that no call waits for more than one other
                for n in range(1, len(word)):
                    lasts[n] = lasts[n] or self.last_token(word, n, lasts)
            before = word[:-1]
            token = self.last_token(word, len(word), lasts, END)
            tokens, at = [token], len(word) - len(token) + len(END)
            while at:
                token = lasts[at]
                tokens.append(token)
                at -= len(token)
            tokens.reverse()
            self.words[word] = b" ".join([self.ids[t] for t in tokens])
        self._count(words, self.words)

    def decode(self, ids: bytes) -> bytes:
        """The text of token ids in decimal: their strings in the vocabulary, joined by one space. An unknown id is an error."""
        return b" ".join(map(self.tokens.__getitem__, ids.split()))

    def words_of(self, pieces: list[bytes]) -> list[list[str]]:
        """The words of each piece. Of visible ASCII, the normalizer only lowers the case."""
        plain_ones = [p for p in pieces if VISIBLE(p)]
        split: dict[bytes, list[str]] = {}
        words: list[str] = []
        at = iter(plain_ones)
        for word in self.ascii_words(b"\n".join([*plain_ones, b""]).decode().lower()):
            if word == "\n":
                split[next(at)], words = words, []
            else:
                words.append(word)
        others = [p for p in pieces if p not in split]
        split.update(zip(others, self._other_words(others)))
        return [split[p] for p in pieces]

    def _other_words(self, pieces: list[bytes]) -> list[list[str]]:
        """The words of each piece, split in one go as white space always parts words."""
        if not pieces:
            return []
        text = self.normalizer.normalize_str(b"\n".join(pieces).decode())
        ends = list(accumulate(len(t) + 1 for t in text.split(" ")))
        if len(ends) != len(pieces) and len(pieces) > 1:  # some hold white space beyond ASCII
            return [self._other_words([piece])[0] for piece in pieces]
        found: list[list[str]] = [[] for _ in pieces]
        at = 0
        for word, (start, _) in self.splitter.pre_tokenize_str(text):
            while start >= ends[at] and len(pieces) > 1:
                at += 1
            found[at].append(word)
        return found

    def lookup(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The token ids of pieces of text without ASCII white space, in decimal; the result may hold others too."""
        added = self._recall(pieces, self.pieces, self.older_pieces)
        new = list(added)
        marked = [p for p in new if b"<" in p and self.cut and self.cut.search(p.decode())]
        if marked:  # parts between special tokens are pieces of their own
            parts = {p: [part for part in self.cut.split(p.decode()) if part] for p in marked}
            self.lookup({part.encode() for found in parts.values() for part in found if part not in self.special})
            for piece, found in parts.items():
                self.pieces[piece] = _joined([b"%d" % self.special[part] if part in self.special else self.pieces[part.encode()] for part in found])
            new = [p for p in new if p not in self.pieces]
        if new:
            split = [words for at in range(0, len(new), 1000) for words in self.words_of(new[at:at + 1000])]
            self.encode_words(set().union(*split))
            words = self.words
            for piece, found in zip(new, split):
                self.pieces[piece] = words[found[0]] if len(found) == 1 else _joined([words[w] for w in found])
        self._count(added, self.pieces)
        return self.pieces


def _joined(found: list[bytes]) -> bytes:
    """The ids of consecutive parts, of which some may have no tokens."""
    return b" ".join([ids for ids in found if ids] if b"" in found else found)


@lru_cache(2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, columns: tuple[str, ...] = ("ids", "decoded"),
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, *columns) for every document.

    ``ids`` holds the token ids in decimal, ``decoded`` the text decoded from them, both joined by one
    space; ``ids_sha256`` and ``decoded_sha256`` are their digests. Null and empty texts have no
    tokens. The tokenizer file must be readable on every machine.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        decodes = any(not name.startswith("ids") for name in columns)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1), BYTES_AT_ONCE):
                text, bounds = data.tobytes(), offsets.tolist()
                pieces = [text[a:b].split() for a, b in zip(bounds, bounds[1:])]
                encoder.forget()
                known = encoder.lookup(set().union(*pieces))
                counts, made = [], [[] for _ in columns]
                for own in pieces:
                    ids = _joined(list(map(known.__getitem__, own)))
                    counts.append(ids.count(b" ") + 1 if ids else 0)
                    decoded = encoder.decode(ids) if decodes else b""
                    for name, values in zip(columns, made):
                        value = ids if name.startswith("ids") else decoded
                        values.append(hashlib.sha256(value).hexdigest() if name.endswith("_sha256") else value.decode())
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(counts, pa.int64()), *(pa.array(v, pa.string()) for v in made)],
                                                 ["doc_id", "n_tokens", *columns])

    return plain(docs, id_col, text_col).mapInArrow(encode, ", ".join(("doc_id long, n_tokens long", *(f"{c} string" for c in columns))))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder of tokenizers that TOKENIZER_DIR names; by default one that lower-cases words."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return encode_documents(read_documents(spark, folder), tokenizer_file(), ("ids_sha256", "decoded_sha256"))
