"""Token counts under a unigram model, one pass per shared word beginning.

The most probable cut of a word into vocabulary pieces is found by dynamic
programming from its first character on.  The scores up to a character depend
only on the characters before it, so words that begin alike share them: the
distinct words are walked in order, as the branches of a trie, and only what
lies below the last common character is computed.  Each word's token count is
stored at its end and looked up for every further occurrence.

A piece's probability falls with its place in the vocabulary (Zipf's law).
Characters outside the vocabulary cost one token per byte.  A null or blank
text has no words and no tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import text_slices
from marketframe.llm.subwords import MEMO_WORDS, read_vocabulary

WORD_START = "▁"
BYTE_SCORE = -20.0


class UnigramCounter:
    """Counts tokens of words; keeps the counts of words seen before."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Store the counts of new words, walking them as a trie."""
        if len(self.counts) >= MEMO_WORDS:
            self.counts.clear()
        path, best, tokens = "", [0.0], [0]
        for word in sorted(set(words).difference(self.counts)):
            marked = WORD_START + word
            shared = 0
            for one, other in zip(path, marked):
                if one != other:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode())
                top, count = best[end - 1] + BYTE_SCORE * size, tokens[end - 1] + size
                for start in range(max(0, end - self.longest), end):
                    score = self.scores.get(marked[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            path = marked
            self.counts[word] = tokens[-1]


@lru_cache(maxsize=1)
def unigram_counter(model_file: bytes) -> UnigramCounter:
    """One counter per worker process and vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    pieces = (
        (model.id_to_piece(k), -math.log(k + 2.0))
        for k in range(model.get_piece_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))
    )
    return UnigramCounter(dict(pieces))


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for whole texts."""
    source = documents.select("doc_id", F.col("text").cast("string"))
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unigram_counter(vocabulary.value)
        for part in text_slices(batches):
            texts = [(text or "").split() for text in part.column("text").to_pylist()]
            counter.learn(word for words in texts for word in words)
            tokens = [sum(map(counter.counts.__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")
