"""Byte-pair encoding by forced boundaries, and decoding.

A merge puts two neighbouring bytes into one token.  Two bytes that stand side by side in no
token of the vocabulary are therefore never merged, whatever surrounds them: a text can be
cut between them, the fragments encoded one by one, and their tokens joined.  White space is
in no token at all, so every text falls into fragments of a word or less.  Most fragments
recur, and a task encodes each distinct one once.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fragments remembered per task, and the length above which one is not worth remembering.
MOST_FRAGMENTS, LONG_FRAGMENT = 400_000, 200
# A long text is taken apart in blocks of about this many bytes.
BLOCK_BYTES = 1 << 22
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class Fragments(dict):
    """Token ids (as the bytes of 32-bit integers) by fragment, worked out when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, fragment: bytes) -> bytes:
        found = array("i", self.encode(fragment)).tobytes()
        if len(fragment) <= LONG_FRAGMENT:
            if len(self) >= MOST_FRAGMENTS:
                self.clear()
            self[fragment] = found
        return found


class BoundaryEncoder:
    """Encodes texts with a byte-level, word-ending vocabulary from a tokenizers file.

    ``definition`` is the file's text.  Its own rules clean the text and find words; only
    vocabularies without white space in their tokens are supported.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._prepare()

    def __getstate__(self):
        return self.definition

    def __setstate__(self, definition: str):
        self.definition = definition
        self._prepare()

    def _prepare(self) -> None:
        from tokenizers import Tokenizer

        parts = json.loads(self.definition)
        model, self.ending = parts["model"], parts["model"]["end_of_word_suffix"]
        if not self.ending or model["continuing_subword_prefix"] or model["ignore_merges"] or parts["decoder"]:
            raise ValueError("only vocabularies of plain merges with word endings are supported")
        self.rules, vocabulary, letters = Tokenizer.from_str(self.definition), model["vocab"], byte_letters()
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        numbers = vocabulary | self.added
        self.tokens = [""] * (max(numbers.values()) + 1)
        for token, number in numbers.items():
            self.tokens[number] = token
        self.single = {letter: vocabulary[letter] for letter in letters}
        self.last = {letter: vocabulary[letter + self.ending] for letter in letters}
        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        self.ranks = {(vocabulary[one], vocabulary[two]): rank for rank, (one, two) in enumerate(merges)}
        self.merged = [vocabulary[one + two] for one, two in merges]
        # Letters that stand side by side inside some token; between any others a text is cut.
        bare = [token.removesuffix(self.ending) for token in vocabulary]
        self.neighbours = {pair for token in bare for pair in zip(token, token[1:])}
        if any(letters[byte] in pair for byte in b" \t\n\v\f\r" for pair in self.neighbours):
            raise ValueError("tokens that hold white space are not supported")
        # Whether ASCII letters alone are one word in lower case, so that most words need no rules.
        self.lowers = self._cleaned(ascii_letters) == [ascii_letters.lower()]
        self.words, self.pieces = Fragments(self._unspaced), {}

    def _cleaned(self, text: str) -> list[str]:
        """The words that the file's rules make of a text, in byte letters."""
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]

    def _merged(self, ids: list[int]) -> list[int]:
        """Merge neighbours, the lowest-ranked first and the left one on ties."""
        if len(ids) > LONG_FRAGMENT:
            return self._merged_long(ids)
        rank_of, merged, never = self.ranks.get, self.merged, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < never:
            at = ranks.index(rank)
            ids[at : at + 2] = [merged[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), never)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same merges, with the next one found in a heap."""
        size, rank_of = len(ids), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(rank, at) for at, pair in enumerate(zip(ids, ids[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, at = heapq.heappop(waiting)
            right = after[at]
            # An entry is outdated when one of its two parts has been merged since.
            if ids[at] < 0 or right >= size or rank_of((ids[at], ids[right])) != rank:
                continue
            ids[at], ids[right] = self.merged[rank], -1
            after[at] = beyond = after[right]
            if beyond < size:
                before[beyond] = at
                if (found := rank_of((ids[at], ids[beyond]))) is not None:
                    heapq.heappush(waiting, (found, at))
            if before[at] >= 0 and (found := rank_of((ids[before[at]], ids[at]))) is not None:
                heapq.heappush(waiting, (found, before[at]))
        return [number for number in ids if number >= 0]

    def _word(self, word: str) -> list[int]:
        """Tokens of one cleaned word: its fragments between forced boundaries, one after another."""
        found = self.pieces.get(word)
        if found is None:
            cuts = [at for at, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.neighbours]
            found = []
            for begin, end in zip([0, *cuts], [*cuts, len(word)]):
                letters = word[begin:end]
                ids = [self.single[letter] for letter in letters]
                if end == len(word):
                    ids[-1] = self.last[letters[-1]]
                found += self._merged(ids)
            if len(word) <= LONG_FRAGMENT:
                if len(self.pieces) >= MOST_FRAGMENTS:
                    self.pieces.clear()
                self.pieces[word] = found
        return found

    def _unspaced(self, text: bytes) -> list[int]:
        """Tokens of a text without white space."""
        if self.lowers and text.isalpha():
            return self._word(text.lower().decode())
        ids: list[int] = []
        text = text.decode()
        for part in self.added_pattern.split(text) if self.added else [text]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                for word in self._cleaned(part):
                    ids += self._word(word)
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a UTF-8 text."""
        blocks, begin = [], 0
        while begin < len(text):
            space = _SPACE.search(text, begin + BLOCK_BYTES)
            end = space.start() if space else len(text)
            blocks.append(b"".join(map(self.words.__getitem__, text[begin:end].split())))
            begin = end
        return np.frombuffer(b"".join(blocks), np.int32)


def read_encoder(tokenizer_path: str) -> BoundaryEncoder:
    """The encoder of a tokenizers file that the calling process can read."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return BoundaryEncoder(file.read())


def encode_texts(docs: DataFrame, encoder: BoundaryEncoder) -> DataFrame:
    """Encode every whole text: ``doc_id`` and ``ids`` (array of int), one row per row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  No begin, end or padding
    tokens are added; an added token's own string in a text gives that token.  A null or empty
    text has an empty array.  The encoder travels with the job.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in batches:
            found = [encode(text.as_buffer().to_pybytes()) if text.is_valid else np.zeros(0, np.int32) for text in batch.column("text").cast(pa.binary())]
            ends = np.cumsum([0, *map(len, found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, encoder: BoundaryEncoder) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``: the tokens' text, one space between tokens.

    Word endings and added tokens stay visible.  A null or empty array gives an empty text;
    an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(encoder)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value.tokens)
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            # Arrow joins each row's tokens; one row's text is bounded by its batch.
            words = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), tokens.cast(pa.large_string()).take(ids.values))
            texts = pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, encoded.drop("decoded").schema.add("decoded", "string"))
