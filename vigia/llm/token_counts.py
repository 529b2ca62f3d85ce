"""Count the tokens that a byte-level BPE tokenizer makes of each text.

Tokens never reach across a space that a visible character follows, so a text
is counted as the sum over its pieces between such spaces. Pieces that are
one token of the vocabulary are known from the start: each vocabulary string
is encoded once, and those that come out as a single token are kept. Only the
other pieces go through the merges, once per piece and worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vigia.llm.words import pieces

#: Characters of which none is white space in any Unicode version: printable ASCII, the alphabets up to
#: Canadian syllabics, and the CJK and Hangul blocks.
VISIBLE = "!-~¡-ᙿ、-퟿"
_CUT = re.compile(f" (?=[{VISIBLE}])")
_OTHER_SPACE = re.compile(f" (?![{VISIBLE}])")


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text, if its tokens can be counted piece by piece."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    parts = json.loads(text)
    split = parts["pre_tokenizer"] or {}
    cuts = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
    if not cuts or parts["normalizer"] or any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"]):
        raise ValueError(f"{path}: not a plain byte-level BPE tokenizer")
    return text


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Pieces that follow a space and are one token together with it."""
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in texts if re.fullmatch(f" [{VISIBLE}]+", t)]
    return [t[1:] for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)) if len(e.ids) == 1]


class PieceCounts(dict):
    """Tokens of each piece that follows a space; merges what it has not seen."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str], most: int = 400_000):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.whole, self.most = tokenizer, whole, most

    def __missing__(self, piece: str) -> int:
        count = self.first(" " + piece)
        if len(piece) < 100:
            self[piece] = count
        return count

    def first(self, text: str) -> int:
        """Tokens of a text by the library alone."""
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if len(self) > self.most:  # keeps the worker's memory bounded, at the price of merging anew
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        head, *rest = _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        return (self.first(head) if head else 0) + sum(map(self.__getitem__, rest))


def _counter(tokenizer: str, whole: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        counts = PieceCounts(Tokenizer.from_str(tokenizer), whole)
        for batch in batches:
            for part in pieces(pa.Table.from_batches([batch]), "text"):
                texts = part["text"]
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                tokens = pa.array([counts.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())
                yield from pa.table({"doc_id": part["doc_id"], "n_bytes": size, "n_tokens": tokens}).to_batches()

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Bytes and tokens of every document: doc_id, n_bytes, n_tokens.

    The counts equal those of the tokenizers library without added begin or
    end tokens; a special token's string within a text counts as that token.
    Null and empty texts have no bytes and no tokens. The driver reads the
    tokenizer file; executors need no copy of it.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    run = _counter(tokenizer, whole_tokens(Tokenizer.from_str(tokenizer)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
