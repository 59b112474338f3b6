"""Token counts of a unigram tokenizer, computed once for each shared prefix of the words.

The best segmentation of a word's first characters doesn't depend on what
follows.  The different words of a batch are therefore walked in the order of a
trie: each step down adds the best score of one more character, and words with
a common prefix share its steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for the space before a word
BYTE_PENALTY = 10.0  # how much worse a byte is than the rarest piece
HELD_WORDS = 500_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with a log-probability each.

    The file lists pieces from frequent to rare; a piece at position r gets the
    probability that Zipf's law gives it, 1 / r up to a common factor.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(pieces, 1)}


def count_words(words: list[str], pieces: dict[str, float], longest: int, byte: float) -> list[int]:
    """Tokens of the best segmentation of each of the sorted ``words``.

    ``scores[d]`` and ``tokens[d]`` describe the best segmentation of the
    current word's first d characters, the path from the trie's root.  A
    character that no piece covers takes a token for each of its bytes.  Of
    equally good segmentations the one with the longest last piece counts.
    """
    scores, tokens, found, last = [0.0], [0], [], ""
    get = pieces.get
    for word in words:
        shared = 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        del scores[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            best, count = -math.inf, 0
            for begin in range(max(0, end - longest), end):
                score = get(word[begin:end])
                if score is not None and scores[begin] + score > best:
                    best, count = scores[begin] + score, tokens[begin] + 1
            if word[end - 1] not in pieces:
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                if scores[end - 1] + size * byte > best:
                    best, count = scores[end - 1] + size * byte, tokens[end - 1] + size
            scores.append(best)
            tokens.append(count)
        found.append(tokens[-1])
        last = word
    return found


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``words`` and ``tokens`` of every whole text.

    Words end at white space, and each is encoded with the space before it.
    A NULL text, an empty one and one of white space have no words and no
    tokens.  Rows and ids may repeat; no rows give no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sent.value
        longest, byte = max(map(len, pieces), default=1), min(pieces.values(), default=0.0) - BYTE_PENALTY
        known: dict[str, int] = {}

        def count_texts(texts: list[list[str]]) -> list[tuple[int, int]]:
            if len(known) > HELD_WORDS:
                known.clear()
            new = sorted(set().union(*texts).difference(known))
            known.update(zip(new, count_words([SPACE + w for w in new], pieces, longest, byte)))
            return [(len(words), sum(map(known.__getitem__, words))) for words in texts]

        for batch in batches:
            counts, held, size = [], [], 0
            for text in batch.column(1):
                held.append((text.as_py() or "").split())
                size += len(held[-1])
                if size > HELD_WORDS:
                    counts += count_texts(held)
                    held, size = [], 0
            words, tokens = np.array(counts + count_texts(held), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(tokens)],
                                             names=["doc_id", "words", "tokens"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), text_column).mapInArrow(
        count, f"doc_id {id_type}, words long, tokens long")
