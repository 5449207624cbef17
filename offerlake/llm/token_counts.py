"""Exact token counts of texts and of all their prefixes, by prefix dynamic programming.

For byte-pair pieces, two neighbouring tokens of an encoding are exactly those that the
encoder leaves apart when it sees them alone.  The last token of a prefix is therefore the
one piece ending there that agrees with the last token of the shorter prefix before it,
and its token count is that prefix's count plus one.  One pass over a text gives the count
of every prefix, so questions about truncation and budgets need no second encoding.

No piece runs from a word into the space after it, so the pass works word by word, and
each distinct word is solved once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Solved words and token pairs kept per task.
MOST_WORDS, MOST_PAIRS = 400_000, 1_000_000


def read_pieces(model_path: str) -> dict[str, float]:
    """The ordinary pieces of a byte-pair model file with their merge scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    return {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }


def merge_order(text: str, scores: dict[str, float]) -> list[tuple[str, str]]:
    """The merges that encode a short text: best-scored neighbours first, the left ones on ties."""
    parts, merges = list(text), []
    while len(parts) > 1:
        score, at = max((scores.get(a + b, -float("inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if score == -float("inf"):
            break
        merges.append((parts[-at], parts[-at + 1]))
        parts[-at : -at + 2] = [parts[-at] + parts[-at + 1]]
    return merges


def piece_edges(scores: dict[str, float]) -> dict[str, tuple[list[str], list[str]]]:
    """For each piece an encoder can produce, how its left and its right edge grew, latest first."""
    edges: dict[str, tuple[list[str], list[str]]] = {}
    for piece in sorted(scores, key=len):
        if len(piece) == 1:
            edges[piece] = ([piece], [piece])
            continue
        merges = merge_order(piece, scores)
        if len(merges) == len(piece) - 1:
            left, right = merges[-1]
            edges[piece] = ([piece, *edges[left][0]], [piece, *edges[right][1]])
    return edges


class PrefixCounter:
    """Token counts for every prefix of a text under a table of scored pieces.

    ``scores`` and ``edges`` come from ``read_pieces`` and ``piece_edges``.  Characters
    outside the table count one token per UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float], edges: dict[str, tuple[list[str], list[str]]] | None = None):
        self.scores = scores
        self.edges = piece_edges(scores) if edges is None else edges
        self.pieces = ["", *self.edges]
        # Pieces by their letters from last to first; the entry "" holds the piece's number.
        self.endings: dict = {}
        for number, piece in enumerate(self.pieces[1:], 1):
            node = self.endings
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = number
        self.newline_apart = not any("\n" in piece for piece in scores)
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("pieces that run past a word's end are not supported")
        self.apart: dict[int, bool] = {}
        self.words = _Solved(self, SPACE)
        self.starts = _Solved(self, "")

    def _stay_apart(self, one: str, two: str) -> bool:
        """Whether the encoder, given two finished pieces side by side, never merges across their border.

        Walks back in time: the piece finished last is taken apart first, and a merge
        across the border happened if it scored better than what followed it.
        """
        if one not in self.edges:
            return True
        scores, left, right = self.scores, self.edges[one][1], self.edges[two][0]
        i = j = 0
        after, tie = -float("inf"), False
        while True:
            across = scores.get(left[i] + right[j])
            if across is not None and (across > after or tie and across == after):
                return False
            undo_left = scores[left[i]] if i + 1 < len(left) else float("inf")
            undo_right = scores[right[j]] if j + 1 < len(right) else float("inf")
            if undo_left == undo_right == float("inf"):
                return True
            if undo_left < undo_right:
                after, i, tie = undo_left, i + 1, False
            else:
                # Of equal scores the left merge comes first, here the one across the border.
                after, j, tie = undo_right, j + 1, True

    def segment(self, text: str) -> list[int]:
        """Counts of the prefixes of one word with the spaces before it, from the first character on."""
        pieces, apart, many = self.pieces, self.apart, len(self.pieces)
        last, counts = [0], [0]
        for end in range(1, len(text) + 1):
            node, begin = self.endings, end
            while begin:
                begin -= 1
                node = node.get(text[begin])
                if node is None:
                    begin = -1
                    break
                piece = node.get("")
                if piece:
                    pair = last[begin] * many + piece
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(pieces[last[begin]], pieces[piece])
                    if fits:
                        last.append(piece)
                        counts.append(counts[begin] + 1)
                        break
            else:
                begin = -1
            if begin < 0:
                last.append(0)
                counts.append(counts[-1] + len(text[end - 1].encode()))
        if len(apart) > MOST_PAIRS:
            apart.clear()
        return counts[1:]

    def _lines(self, text: str) -> list[str]:
        text = text.replace(SPACE, " ")
        return text.split("\n") if self.newline_apart else [text]

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        lines = self._lines(text)
        total = len(lines) - 1
        lines[0] = " " + lines[0]
        for line in lines:
            if line:
                words = line.split(" ")
                if "" in words[1:]:
                    total += sum(self.starts[part.replace(" ", SPACE)] for part in re.findall(" +[^ ]*|[^ ]+", line))
                else:
                    total += sum(map(self.words.__getitem__, words[1:])) + (self.starts[words[0]] if words[0] else 0)
        return total

    def prefixes(self, text: str) -> list[int]:
        """Tokens of the first one, two, ... characters of a text."""
        if not text:
            return []
        counts: list[int] = []
        for i, line in enumerate(self._lines(text)):
            if i:
                counts.append(counts[-1] + 1 if counts else 2)
            before = counts[-1] if counts else 0
            for part in re.findall(" +[^ ]*|[^ ]+", line if i else " " + line):
                counts += [before + n for n in self.segment(part.replace(" ", SPACE))]
                before = counts[-1]
            if not i:
                # The space put before the text belongs to its first character.
                counts = counts[1:]
                if not line:
                    counts = []
        return counts


class _Solved(dict):
    """Whole-word counts, solved when first asked for and forgotten when there are too many."""

    def __init__(self, counter: PrefixCounter, before: str):
        self.counter, self.before = counter, before

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        found = self[word] = self.counter.segment(self.before + word)[-1]
        return found


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every whole text, without begin, end or other added tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``model_path`` names
    a byte-pair sentencepiece model that the calling process can read; its pieces travel
    with the job.  Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  A null text counts as empty: no bytes, no tokens.
    """
    scores = read_pieces(model_path)
    pieces = docs.sparkSession.sparkContext.broadcast((scores, piece_edges(scores)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(*pieces.value)
        for batch in batches:
            texts = batch.column("text")
            sizes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
            tokens = pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = columns.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def with_prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``prefix_tokens``: entry i holds the exact token count of the first i characters, from 1 on.

    Returns ``doc_id``, ``text`` and ``prefix_tokens``; a null or empty text has an empty array.
    """
    scores = read_pieces(model_path)
    pieces = docs.sparkSession.sparkContext.broadcast((scores, piece_edges(scores)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(*pieces.value)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                counts = pa.array([counter.prefixes(one.column("text")[0].as_py() or "")], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*one.columns, counts], ["doc_id", "text", "prefix_tokens"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(counted, "doc_id long, text string, prefix_tokens array<int>")


def characters_within(prefix_tokens: Column | str, budget: int) -> Column:
    """How many leading characters fit a token budget, read off the stored prefix counts."""
    fits = F.transform(prefix_tokens, lambda tokens, at: F.when(tokens <= budget, at + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))
