"""Count the tokens of whole texts under a unigram model.

A text is cut into pre-tokens, and the likeliest split of each into vocabulary
pieces gives its tokens.  Pre-tokens that begin alike share the scores of their
common beginning: new ones are visited in sorted order, which walks their trie
depth first, so each shared prefix is scored once.  The counts where pre-tokens
end are kept for the rest of the task.
"""

from __future__ import annotations

import math
import os
import re
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from jobsight.llm.tables import add_text_columns
from jobsight.llm.words import text_slices

PRE_TOKEN = re.compile(r" ?\w+| ?[^\w\s]+|\s")
"""A word or a run of symbols with the blank before it, or a lone blank."""

KEPT_COUNTS = 1_000_000
"""Pre-tokens whose counts a task remembers; beyond it starts anew."""


def log_probabilities(scores: list[float]) -> list[float]:
    """Log probabilities of pieces from the scores of their model file, in its order.

    A unigram model's scores are log probabilities.  Other models only number
    their pieces by rank; by Zipf's law a piece's probability falls with it.
    """
    if any(score != int(score) for score in scores):
        return scores
    total = math.log(sum(1 / rank for rank in range(1, len(scores) + 1))) if scores else 0.0
    return [-math.log(rank) - total for rank in range(1, len(scores) + 1)]


def read_pieces(path: str) -> dict[str, float]:
    """Log probabilities of the pieces of a sentencepiece model file, special and byte pieces left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = log_probabilities([model.get_score(i) for i in ids])
    return {model.id_to_piece(i).replace("▁", " "): score for i, score in zip(ids, scores)}


class UnigramCounter:
    """Number of tokens of the likeliest split, for many pre-tokens."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def learn(self, pre_tokens: set[str]) -> None:
        """Keep the counts of new pre-tokens; a character without a piece takes its UTF-8 bytes."""
        pieces, longest, unknown = self.pieces, self.longest, self.unknown
        best, tokens, before = [0.0], [0], ""
        for word in sorted(pre_tokens):
            shared = len(commonprefix((before, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    score = pieces.get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                if word[end - 1] not in pieces and best[end - 1] + unknown > top:
                    top, count = best[end - 1] + unknown, tokens[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
                best.append(top)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            before = word

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(pre-tokens, tokens) of each text; (0, 0) for null."""
        found = [PRE_TOKEN.findall(text or "") for text in texts]
        if len(self.counts) > KEPT_COUNTS:
            self.counts.clear()
        self.learn({word for words in found for word in words if word not in self.counts})
        return [(len(words), sum(map(self.counts.__getitem__, words))) for words in found]


def count_tokens(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``documents`` with ``n_pretokens`` and ``n_tokens``, 0 for null and empty texts.

    ``model_file`` is a sentencepiece model; the default is the one in the folder
    that the environment variable TOKENIZER_DIR names.  Only the program that
    calls this reads it.  Input columns with the added names are replaced.
    """
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    counter: list[UnigramCounter] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not counter:
            counter.append(UnigramCounter(shared.value))
        counts = []
        for first, end in text_slices(texts, 1 << 20):
            counts += counter[0].count(texts.slice(first, end - first).to_pylist())
        return [pa.array([c[side] for c in counts], pa.int64()) for side in (0, 1)]

    added = [StructField("n_pretokens", LongType()), StructField("n_tokens", LongType())]
    return add_text_columns(documents.drop("n_pretokens", "n_tokens"), "text", added, compute)
