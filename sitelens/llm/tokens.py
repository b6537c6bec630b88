"""BPE encoding and decoding of whole texts, with chunks of text that documents share encoded once.

A hash over the last 32 bytes cuts each text where its value is rare, so equal passages are cut alike
wherever they stand. A chunk's tokens are kept by its bytes and reused in every later text. A cut may
fall inside a word: the stretch from the last white space before a cut to the first one after it is
encoded again, over as many chunks as it takes to find white space. The tokenizers served here drop white
space and join no token over it, so from there on the chunk's tokens agree with those of the whole text.
Inside a new chunk, words seen before are looked up in the same way.

Each Python worker holds its own bounded stores; nothing is shuffled or broadcast, and a lost executor
costs only its running tasks.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.common import documents, releasing, utf8_views
from sitelens.llm.repeats import GRAM, gram_ids

#: A cut follows about one position in 2**CUT_BITS.
CUT_BITS = 9
SPACES = b" \t\n\r\x0b\x0c"


class Store(dict):
    """Values made on first use; at ``size`` entries, those not used since the last clearing are forgotten."""

    def __init__(self, make, size: int) -> None:
        self.make, self.size, self.old = make, size, {}

    def __missing__(self, key):
        if (value := self.old.get(key)) is None:
            value = self.make(key)
        if len(self) * 2 >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class ChunkEncoder:
    """Encodes and decodes texts; results are those of the tokenizer on the whole text."""

    def __init__(self, path: str, words: int = 800_000, chunks: int = 20_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if self.tokenizer.decoder is not None or encode("the cat") != encode("the") + encode("cat"):
            raise ValueError(f"{path}: this tokenizer joins tokens over white space or decodes with more than spaces")
        #: Whether words of ASCII letters need no normalising but for their case, and end at a full stop or comma.
        self.plain = encode("The, cat.") == [t.id for word in ("the", ",", "cat", ".") for t in self.tokenizer.model.tokenize(word)]
        self.words, self.chunks = Store(self._encode_word, words), Store(self._encode_chunk, chunks)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(size)]

    def _encode_word(self, word: bytes) -> bytes:
        if self.plain and word.isalpha():  # ASCII letters only
            if not word.islower():
                return self.words[word.lower()]
            ids = [t.id for t in self.tokenizer.model.tokenize(word.decode())]
        elif self.plain and word[:-1].isalpha() and word[-1:] in b".,":
            return self.words[word[:-1]] + self.words[word[-1:]]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _encode_chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """Its part before the first white space, the tokens of what lies between, its part after the last."""
        words = chunk.split()
        head = b"" if chunk[:1] in SPACES else words.pop(0)
        if len(head) == len(chunk):
            return head, b"", b""
        tail = b"" if chunk[-1:] in SPACES else words.pop()
        return head, b"".join(map(self.words.__getitem__, words)), tail

    def encode(self, text: bytes, cuts: list[int]) -> bytes:
        """Token ids (little-endian unsigned 32-bit); ``cuts`` end the chunks, the last one too."""
        parts, at, crossing = [], 0, b""
        for cut in cuts:
            chunk = text[at:cut]
            head, middle, tail = self.chunks[chunk]
            crossing, at = crossing + head, cut
            if len(head) < len(chunk):
                parts += [self.words[crossing], middle] if crossing else [middle]
                crossing = tail
        if crossing:
            parts.append(self.words[crossing])
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Ends of chunks in a run of bytes: where the hash of the last GRAM bytes is rare and a character starts."""
    ends = np.flatnonzero(gram_ids(data) >> np.uint64(64 - CUT_BITS) == 0) + GRAM
    ends = ends[ends < len(data)]
    return ends[data[ends] & 0xC0 != 0x80]


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for first, end, data, bounds in utf8_views(batch.column(1)):
                cuts = chunk_cuts(data) if len(data) >= GRAM else np.zeros(0, np.int64)
                places = np.searchsorted(cuts, bounds)
                coded = [
                    encoder.encode(data[a:b].tobytes(), [*(cuts[i:j][cuts[i:j] > a] - a).tolist(), int(b - a)] if b > a else [])
                    for a, b, i, j in zip(bounds[:-1], bounds[1:], places[:-1], places[1:], strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(coded, pa.binary()), pa.array(map(encoder.decode, coded), pa.string())],
                    names=["text_id", "ids", "decoded"],
                )

    return encode


def encode_texts(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """text_id, n_tokens, ids and decoded for every row of ``texts`` (text_id, text).

    ids holds the token ids as little-endian unsigned 32-bit integers, without added special tokens;
    decoded is their text with special tokens kept. Both equal what the tokenizers library gives for the
    whole text; a null text reads as empty. ``tokenizer_file`` must be readable on every executor.
    """
    kind = texts.schema["text_id"].dataType.simpleString()
    coded = texts.select("text_id", "text").mapInArrow(releasing(_encode(tokenizer_file)), f"text_id {kind}, ids binary, decoded string")
    return coded.select("text_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the decoded text."""
    coded = encode_texts(documents(spark, tables_dir).select(F.col("doc_id").alias("text_id"), "text"), default_tokenizer())
    return coded.select(
        F.col("text_id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
