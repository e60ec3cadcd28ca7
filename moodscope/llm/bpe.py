"""Byte-level BPE as a streaming transducer, and its decoder.

A merge list fixes how far text to the right can still change tokens on the
left.  `BytePairEncoder` computes that distance once and then encodes words of
any length in windows: a token leaves the window as soon as nothing that follows
can change it, so memory stays constant.  Decoding feeds token bytes to an
incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.batches import keyed_texts, map_rows, restored_id

#: How byte-level BPE splits text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between two visible characters always starts a word.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
#: Without this, every space in a text is such a cut.
WIDE_GAP = regex.compile(r"\s\s")
PIECE_CHARS = 1 << 16
#: Bytes of a long word settled by each window.
STABLE_BYTES = 512
CACHED_WORDS = 1 << 17
CACHED_CHARS = 48


def byte_letters() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _WordCache(dict):
    """Encoded words in two generations, so that frequent ones outlive a full cache."""

    def __init__(self, encode: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class BytePairEncoder:
    """Encoder and decoder for the JSON text of a byte-level BPE tokenizer."""

    def __init__(self, spec: str) -> None:
        tokenizer = json.loads(spec)
        model, letters = tokenizer["model"], byte_letters()
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if all(c in letters for c in t)}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.no_merge = (len(pairs), -1)
        self.lookahead = self._sufficient_lookahead()
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.words = _WordCache(lambda word: array("I", self.encode_word(word.encode())).tobytes(), CACHED_WORDS)
        self.spaced = _WordCache(lambda chunk: self._words(" " + chunk), 2 * CACHED_WORDS)

    def _sufficient_lookahead(self) -> int:
        """Bytes to the right of a token after which no further text changes it.

        Text to the right changes a token only through a merge (u, v) that
        happens or fails there, which moves the first difference left by
        len(u).  The next merge to carry it on is of a later rank, and its right
        part begins with u.  The longest such chain is the bound.
        """
        reach: dict[int, int] = {}
        begins_with: dict[int, int] = {}
        longest = 1
        for (left, right), (_, merged) in self.merges.items():
            carried, part = 0, right
            while part is not None:
                carried = max(carried, reach.get(part, 0))
                part = begins_with.get(part)
            far = len(self.token_bytes[left]) + carried
            reach[left] = max(reach.get(left, 0), far)
            longest = max(longest, far)
            begins_with.setdefault(merged, left)
        return longest

    def _merge(self, data: bytes) -> list[int]:
        """Token ids of one window: the lowest-ranked pair merges first, leftmost among equals."""
        found, none = self.merges.get, self.no_merge
        ids = [self.byte_ids[b] for b in data]
        pairs = [found(pair, none) for pair in zip(ids, ids[1:])]
        while pairs and (least := min(pairs)) is not none:
            i = pairs.index(least)
            ids[i : i + 2] = [merged] = least[1:]
            del pairs[i]
            if i:
                pairs[i - 1] = found((ids[i - 1], merged), none)
            if i < len(pairs):
                pairs[i] = found((merged, ids[i + 1]), none)
        return ids

    def encode_word(self, data: bytes) -> Iterator[int]:
        """Ids of one word of any length, each emitted once it is stable."""
        window, at = self.lookahead + STABLE_BYTES, 0
        while len(data) - at > window:
            done = 0
            for token in self._merge(data[at : at + window]):
                size = len(self.token_bytes[token])
                if done + size > STABLE_BYTES:
                    break
                yield token
                done += size
            at += done
        yield from self._merge(data[at:])

    def _words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def _plain(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            cut = SAFE_CUT.search(text, at + PIECE_CHARS) if len(text) - at > PIECE_CHARS else None
            end = cut.start() if cut else len(text)
            piece = text[at:end]
            if WIDE_GAP.search(piece):
                yield self._words(piece)
            else:
                first, *spaced = piece.split(" ")
                yield self._words(first) + b"".join(map(self.spaced.__getitem__, spaced))
            at = end

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of the text as little-endian unsigned 32-bit integers, piece by piece."""
        at = 0
        for found in self.special_pattern.finditer(text) if self.special_pattern else ():
            yield from self._plain(text[at : found.start()])
            yield array("I", [self.special[found[0]]]).tobytes()
            at = found.end()
        yield from self._plain(text[at:] if at else text)

    def decode(self, pieces: Iterator[bytes]) -> Iterator[str]:
        """Text of the ids; a character split between tokens waits for its last byte."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in pieces:
            yield machine.decode(b"".join(map(self.token_bytes.__getitem__, memoryview(ids).cast("I"))))
        yield machine.decode(b"", True)


@lru_cache(maxsize=2)
def encoder(spec: str) -> BytePairEncoder:
    """One encoder per worker process, with its cache of words."""
    return BytePairEncoder(spec)


def encode_documents(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text decoded from them.

    spec is the JSON text of a byte-level BPE tokenizer.  Returns doc_id, ids
    (binary, little-endian unsigned 32-bit integers) and decoded, one row per
    input row.  A null text counts as empty and has no ids; a null id stays null;
    repeated rows are encoded each; other columns are ignored.
    """

    def start():
        bpe = encoder(spec)

        def run(rows):
            for key, text in rows:
                pieces = list(bpe.encode(text.decode("utf-8", "replace")))
                yield key, b"".join(pieces), "".join(bpe.decode(iter(pieces)))

        return run

    coded = map_rows(keyed_texts(docs, id_col, text_col), "key long, ids binary, decoded string", start)
    return coded.select(restored_id().alias("doc_id"), "ids", "decoded")


def token_digests(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and SHA-256 digests of ids and decoded text, in constant memory per text.

    The same rules as `encode_documents`, without holding a text's ids.
    """

    def start():
        bpe = encoder(spec)

        def run(rows):
            for key, text in rows:
                ids_sha, text_sha, n = hashlib.sha256(), hashlib.sha256(), 0

                def counted(pieces, sha=ids_sha):
                    nonlocal n
                    for piece in pieces:
                        sha.update(piece)
                        n += len(piece) // 4
                        yield piece

                for piece in bpe.decode(counted(bpe.encode(text.decode("utf-8", "replace")))):
                    text_sha.update(piece.encode())
                yield key, n, ids_sha.hexdigest(), text_sha.hexdigest()

        return run

    coded = map_rows(keyed_texts(docs, id_col, text_col), "key long, n_tokens long, ids_sha256 string, decoded_sha256 string", start)
    return coded.select(restored_id().alias("doc_id"), F.col("n_tokens"), F.col("ids_sha256"), F.col("decoded_sha256"))
