"""Vectorised text processing with NumPy, so a task can tokenise and hash many documents without a per-word loop."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wattloom.functions.hashing import GOLDEN_GAMMA, mix64
from wattloom.llm.columns import text_or_empty
from wattloom.operators.tasks import build_result_schemas
from wattloom.sources.tables import repartition_small_scan

SPACE = ord(" ")

# Approximate bytes of text per batch, which bounds a task's memory use. A longer text starts a new batch.
BATCH_BYTES = 1 << 19

_ROW_BYTES = 64
_LANE_BYTES = 8
_ASCII_FOLDING = bytes(
    SPACE if bytes([code]).isspace() else bytes([code]).lower()[0]
    for code in range(256)
)


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition documents that have too few input splits to use all cores. Large tables are left unchanged."""
    return repartition_small_scan(docs, "doc_id")


def batch_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split the rows into consecutive slices of about ``batch_bytes`` bytes of text each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // batch_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if stop > start
    ]


def make_text_udf(
    func: Callable[[list[bytes]], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which returns one value per UTF-8 text in a batch, as an Arrow UDF. Null is treated as empty."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[rows].to_pylist()), arrow_type)
            for rows in batch_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return lambda text: process_batch(text_or_empty(text).cast("binary"))


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    output_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches (``text`` as UTF-8 bytes). It yields dicts of ``output_schema``."""
    schema, arrow_schema = build_result_schemas(df, [], output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(
            batch[rows]
            for batch in batches
            for rows in batch_slices(batch["text"], batch_bytes)
        ):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.withColumn("text", text_or_empty().cast("binary")).mapInArrow(
        process_partition, schema
    )


def pack_binary_cells(
    values: np.ndarray, offsets: Sequence[int] | np.ndarray
) -> pa.Array:
    """Pack the values between consecutive offsets into one binary value each, which Spark moves without decoding."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int32) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the segment lengths of a ragged array, return each element's segment index and index within it."""
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - counts_to_offsets(counts)[segment_idx],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Those of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, window_size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word indices of each sliding window over the texts.

        Every text has at least one window. Positions past the end of a text are padded with -1.
        """
        text_idx, window_idx = ragged_indices(
            np.maximum(self.counts - window_size + stride - 1, 0) // stride + 1
        )
        word_idx = (self.offsets[text_idx] + window_idx * stride)[:, None] + np.arange(
            window_size
        )
        word_idx[word_idx >= self.offsets[text_idx + 1, None]] = -1
        return text_idx, word_idx


@dataclass(frozen=True)
class Symbols:
    """A batch of texts in one array of codes. Each text is padded with spaces, and space is the only word delimiter."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> "Symbols":
        """Encode one code per byte, lowercasing A to Z. Only ASCII whitespace delimits words."""
        joined = b" " + b"  ".join(texts) + b" " * (1 + _LANE_BYTES)
        codes = np.frombuffer(joined.translate(_ASCII_FOLDING), np.uint8)
        return cls(codes, counts_to_offsets([len(text) + 2 for text in texts]))

    @classmethod
    def of_characters(
        cls, texts: Sequence[bytes], is_word_char: Callable[[str], bool] = str.isalnum
    ) -> "Symbols":
        """Encode one lowercased 16-bit code per character. Characters that fail ``is_word_char`` delimit words."""
        strings = [text.decode(errors="replace") for text in texts]
        joined = " " + "  ".join(strings) + " " * (1 + _LANE_BYTES)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        alphabet = [*range(256), *distinct(code_points[code_points > 255]).tolist()]
        fold_table = np.zeros(alphabet[-1] + 1, np.uint16)
        fold_table[alphabet] = [
            _fold_code_point(code_point) if is_word_char(chr(code_point)) else SPACE
            for code_point in alphabet
        ]
        return cls(
            fold_table.take(code_points),
            counts_to_offsets([len(string) + 2 for string in strings]),
        )

    @property
    def lanes(self) -> np.ndarray:
        """A strided view that reads the codes starting at each position as one 64-bit integer."""
        return np.ndarray(
            (int(self.offsets[-1]),), "<u8", self.codes, strides=self.codes.strides
        )

    def words(self) -> Words:
        """Split the texts into words and compute a 64-bit hash over all codes of each word."""
        boundaries = np.flatnonzero(np.diff(self.codes != SPACE))
        starts = boundaries[::2] + 1
        lengths = boundaries[1::2] - boundaries[::2]
        lane_width = _LANE_BYTES // self.codes.itemsize
        masks = np.array(
            [
                (1 << 64 * num_codes // lane_width) - 1
                for num_codes in range(lane_width + 1)
            ],
            np.uint64,
        )
        hashes = mix64(
            self.lanes[starts] & masks.take(lengths, mode="clip")
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > lane_width)
        extra_lane_counts = (lengths[long_words] - 1) // lane_width
        word_idx, lane_idx = ragged_indices(extra_lane_counts)
        word_idx = long_words[word_idx]
        lane_offsets = (lane_idx + 1) * lane_width
        extra_lanes = self.lanes[starts[word_idx] + lane_offsets] & masks.take(
            lengths[word_idx] - lane_offsets, mode="clip"
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(extra_lanes + lane_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return Words(starts, lengths, hashes, np.searchsorted(starts, self.offsets))


def _fold_code_point(code_point: int) -> int:
    """Lowercase a code point to 16 bits. Those outside the Basic Multilingual Plane map into the surrogate range."""
    lower = ord(chr(code_point).lower()[0])
    return lower if lower < 0x10000 else 0xD800 + lower % 0x800
