"""Token counts and token ids of whole texts with public tokenizer files.

Byte-level BPE never merges across certain places of a text, such as a single space between two
other characters, so a text may be cut there without changing its tokens.  Both functions here
cut texts there and encode every distinct piece once per worker, in batches of a bounded number of
bytes; long texts therefore need no more memory than their own pieces.  Files of other kinds are
encoded text by text.
"""

from __future__ import annotations

import os
import string
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.arrow import slices, text_bytes
from ingot.llm.tables import read_table

# Distinct pieces remembered by a worker before it forgets the rarer half, and bytes per library call.
REMEMBERED_PIECES = 500_000
CALL_BYTES = 1 << 20
# Text cut at a time; a piece is looked up once in each such slice.
SLICE_BYTES = 1 << 22

SPACE, LINE_FEED = 32, 10
# White space beyond ASCII as the first three bytes from its start; of U+0085 and U+00A0 only two count.
_WIDE_WHITE = np.array([
    int.from_bytes(chr(c).encode().ljust(3, b"\0"))
    for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
])

# What a byte can be, as bits: white space, a gap to cut at, the first byte of wide white space, an ASCII
# letter or digit, the first byte of a two-byte letter, a mark.
WHITE, GAP, OPENS_WIDE, ALNUM, OPENS_LETTER, MARK = (np.uint8(1 << i) for i in range(6))
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(9, 14), *range(28, 33)]] |= WHITE
_KINDS[SPACE] |= GAP
_KINDS[np.unique(_WIDE_WHITE >> 16)] |= OPENS_WIDE
_KINDS[list((string.ascii_letters + string.digits).encode())] |= ALNUM
_KINDS[[0xC3, 0xC4, 0xC5, 0xC6, 0xC7, 0xC8, 0xD0, 0xD1]] |= OPENS_LETTER

# A word of Latin or Cyrillic letters in UTF-8, perhaps with the space before it.
WORD = r"^ ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc8\xd0\xd1][\x80-\xbf])+$"
# Byte-level vocabularies write each byte as one visible character; here a zero byte parts words.
BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS[_HIDDEN] = np.arange(256, 256 + len(_HIDDEN))
BYTE_CHARACTERS[0] = SPACE


def piece_starts(data: np.ndarray, limits: np.ndarray, marks: np.ndarray | None = None) -> np.ndarray:
    """Where the pieces of UTF-8 texts begin; ``limits`` are the offsets of the texts (one more than texts).

    A text is cut before a single space between two characters that are not white space.  With
    ``marks``, a table of 256 truth values, it is also cut around such a line feed, and between a letter
    or digit and a marked byte.
    """
    table = _KINDS.copy()
    if marks is not None:
        table[marks] |= MARK
        table[LINE_FEED] |= GAP
    kinds = table[data]
    wide = np.flatnonzero(kinds & OPENS_WIDE)
    if len(wide):
        first, second, third = (data.take(wide + i, mode="clip").astype(np.int64) for i in range(3))
        code = first << 16 | second << 8 | np.where(first == 0xC2, 0, third)
        wide = wide[np.isin(code, _WIDE_WHITE)]
        for i in range(3):  # one byte more after a short one only means fewer cuts
            kinds[np.minimum(wide + i, len(data) - 1)] = WHITE
    begins = np.zeros(len(data) + 1, bool)
    solid = (kinds & WHITE) == 0
    gap = (kinds[1:-1] & GAP) != 0
    gap &= solid[:-2]
    gap &= solid[2:]
    begins[1:-2] = gap
    if marks is not None:
        begins[2:-1] |= gap & (data[1:-1] == LINE_FEED)
        letter = (kinds[:-1] & ALNUM) != 0
        two = (kinds[:-2] & OPENS_LETTER) != 0
        two &= data[1:-1] >= 0x80
        two &= (data[:-2] != 0xC3) | ((data[1:-1] | 0x20) != 0xB7)
        letter[1:] |= two
        letter &= (kinds[1:] & MARK) != 0
        begins[1:-1] |= letter
    begins[limits] = True
    return np.flatnonzero(begins[:-1])


class PieceEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit values, for a BPE file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        # Known pieces are numbered in the order they came; their ids and uses lie in that order.
        self._numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self._known = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)
        self._marks = self._words = None
        splitter = self._tokenizer.pre_tokenizer
        if (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        ):
            # Special tokens must stay whole, so their characters are no marks.
            special = "".join(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
            self._marks = np.isin(np.arange(256), [ord(c) for c in string.punctuation if c not in special])
            # The same merges for words that are split already: most of the time goes into splitting.
            self._words = Tokenizer(self._tokenizer.model)
            self._words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
            vocabulary = self._words.get_vocab()
            self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text; a null has none."""
        data, limits = text_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()))
        starts = piece_starts(data, limits, self._marks)
        pieces = _binary(np.append(starts, len(data)), data).dictionary_encode()
        ids, ends = text_bytes(self._ids(pieces.dictionary).take(pieces.indices))
        bounds = ends[np.searchsorted(starts, limits)].tolist()
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """Ids of each of some distinct pieces; only those not known yet are encoded."""
        if len(self._known) > REMEMBERED_PIECES:
            self._forget_rare()
        own = pieces.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self._numbers.__getitem__, own), np.int64, len(own))
        new = pieces.filter(pa.array(numbers >= len(self._known)))
        if len(new):
            self._known = pa.concat_arrays([self._known, self._encode_new(new)])
            self._uses = np.append(self._uses, np.zeros(len(new), np.int64))
        self._uses[numbers] += 1
        return self._known.take(pa.array(numbers))

    def _forget_rare(self) -> None:
        """Keep the most used pieces, of equally used ones the latest; old uses count half from then on."""
        kept = np.sort(np.argsort(self._uses, kind="stable")[-(REMEMBERED_PIECES // 2) :])
        pieces = list(self._numbers)
        self._numbers = defaultdict(count(len(kept)).__next__, zip(map(pieces.__getitem__, kept.tolist()), count()))
        self._known = self._known.take(pa.array(kept))
        self._uses = self._uses[kept] // 2

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        """Ids of each piece, in library calls of about equal size."""
        plain = np.zeros(len(pieces), bool)
        if self._words:
            plain = pc.match_substring_regex(pieces, WORD).to_numpy(zero_copy_only=False)
        found = [self._word_ids(batch) for batch in _calls(_values(pieces, plain))]
        for batch in _calls(_values(pieces, ~plain)):
            encoded = self._tokenizer.encode_batch_fast([piece.decode() for piece in batch], add_special_tokens=False)
            found.append(pa.array([array("I", e.ids).tobytes() for e in encoded], pa.large_binary()))
        order = np.argsort(~plain, kind="stable")  # words first, as they were encoded
        return pa.concat_arrays(found).take(pa.array(np.argsort(order)))

    def _word_ids(self, words: list[bytes]) -> pa.Array:
        """Ids of each word from one library call; the bytes that each token stands for tell where words end."""
        text = BYTE_CHARACTERS[np.frombuffer(b"\0".join(words), np.uint8)].tobytes().decode("utf-16-le")
        ids = np.array(self._words.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([len(word) for word in words])) + 1
        return _binary(np.append(0, 4 * ends), ids)


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring offsets, counted in bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _values(pieces: pa.Array, chosen: np.ndarray) -> list[bytes]:
    return pieces.filter(pa.array(chosen)).to_numpy(zero_copy_only=False).tolist()


def _calls(pieces: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of pieces with about CALL_BYTES each."""
    call = np.cumsum([len(piece) for piece in pieces]) // CALL_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(call)) + 1).tolist(), len(pieces)]
    return (pieces[a:b] for a, b in zip(bounds, bounds[1:], strict=False) if a < b)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a file, kept between tasks."""
    return PieceEncoder(path)


@lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, for a ``.json`` or ``.model`` file."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    encoder = piece_encoder(path)
    return lambda texts: [len(ids) // 4 for ids in encoder.encode(texts)]


def count_tokens(docs: DataFrame, tokenizer_file: str, column: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) to every row: the token count of the whole text, 0 if null or empty.

    No begin, end or other special token is added.  ``tokenizer_file`` must be readable on the
    executors.  An existing column ``n_tokens`` is replaced; repeated rows stay.
    """
    kept = docs.drop("n_tokens")
    schema = kept.withColumn("n_tokens", F.lit(0).cast("long")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = token_counter(tokenizer_file)
        for part in slices(batches, column, SLICE_BYTES):
            texts = [text or "" for text in part.column(column).to_pylist()]
            yield part.append_column("n_tokens", pa.array(counts(texts), pa.int64()))

    return kept.mapInArrow(count, schema)


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context ``limit``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
