"""Byte-level BPE: encode text with a ranked vocabulary and decode token ids.

Merges run as a fold over each word's bytes, using Spark higher-order functions and a constant rank map.
Most words in a corpus are duplicates, so only distinct words are encoded: common words once for the whole
corpus, and the rest once per document block that contains them. The corpus is never joined or grouped by word.
"""

import base64
import heapq
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
import zstandard
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.arrays import Batches
from playmart.llm.frames import (
    as_scalar_subquery,
    let,
    shuffle_partitions,
    written_steps,
)
from playmart.llm.words import Words
from playmart.operators.relational import spread
from playmart.scratch import materialize, new_scratch_path

# Pre-tokenization pattern published with the GPT-2 vocabulary. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

BLOCK_BYTES = 8 << 20
MAX_FOLD_WORD_LENGTH = 256

# Common words come from a 1/8 sample of the texts. The count and length limits cap the data sent to each executor.
# The choice of common words only affects how often a word is encoded, never the result.
MAX_COMMON_WORDS = 1_000_000
_MAX_COMMON_WORD_LENGTH = 24
_SAMPLE_FRACTION = 1 / 8

_RANK_BUCKETS = 1 << 15
_POSITION_BITS = 9
_NO_MERGE = 2**31 - 2**_POSITION_BITS
_ITEMS_PER_BATCH = 100_000

Postprocessor = Callable[[pa.ListArray], dict[str, pa.Array]]


@dataclass(frozen=True)
class BytePairCoder:
    """BPE tokenizer. ``ranks`` maps each byte string to its rank, which is both its merge priority and token id."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        if self.size << _POSITION_BITS > _NO_MERGE:
            raise ValueError(f"ranks must be below {_NO_MERGE >> _POSITION_BITS}")

    @classmethod
    def from_rank_file(cls, path: str) -> "BytePairCoder":
        """Load a local vocabulary file with one ``<base64 token> <rank>`` entry per line."""
        entries = (
            line.rsplit(b" ", 1)
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.ranks.values()) + 1

    def encode(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        max_common_words: int = MAX_COMMON_WORDS,
    ) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for each row of ``docs``, without special tokens.

        A null or empty ``text`` produces no tokens. Document ids are passed through, so they may be null or
        duplicated. Other columns are ignored. Among merges of equal rank, the leftmost is applied first.
        The fold is quadratic in word length, so words longer than ``MAX_FOLD_WORD_LENGTH`` bytes use an
        equivalent heap-based algorithm. Texts and words can therefore be of any length.
        """
        return self._encoded(
            docs,
            block_bytes,
            max_common_words,
            lambda ids: {"token_ids": ids},
            "token_ids array<int>",
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode ``token_ids`` to bytes, skipping null and unknown ids. A null array decodes to empty bytes."""
        token_bytes = self._pieces()
        return F.arrow_udf(
            lambda ids: _decode_tokens(ids.fill_null([]), token_bytes), "binary"
        )(token_ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode ``docs`` like ``encode`` and decode them in the same task, avoiding per-token overhead in the JVM.

        Returns ``doc_id``, ``packed_ids`` (little-endian unsigned 32-bit integers, the format training jobs
        read) and the ``decoded`` bytes.
        """
        token_bytes = self._pieces()

        def pack_and_decode(ids: pa.ListArray) -> dict[str, pa.Array]:
            packed = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
            return {
                "packed_ids": _to_binary_array(packed, 4 * arrays.list_offsets(ids)),
                "decoded": _decode_tokens(ids, token_bytes),
            }

        return self._encoded(
            docs,
            BLOCK_BYTES,
            MAX_COMMON_WORDS,
            pack_and_decode,
            "packed_ids binary, decoded binary",
        )

    def _encoded(
        self,
        docs: DataFrame,
        block_bytes: int,
        max_common_words: int,
        finish: Postprocessor,
        output_schema: str,
    ) -> DataFrame:
        texts_df = docs.select("doc_id", "text")
        common_files = self._shipped_common_words(texts_df, max_common_words)
        id_type = texts_df.dtypes[0][1]
        block_schema = f"doc_ids array<{id_type}>, texts binary, phrases binary, words array<binary>"
        blocks_df = texts_df.mapInArrow(
            partial(_index_blocks, block_bytes, common_files), block_schema
        )
        # Shuffle the compressed blocks into a new stage. Two Python steps in one task would double the workers, which
        # stay alive and hold their memory for all later jobs. Each task's blocks go to one partition, so retries are safe.
        blocks_df = blocks_df.withColumn("sender", F.spark_partition_id())
        blocks_df = blocks_df.repartitionById(
            shuffle_partitions(docs.sparkSession), "sender"
        )
        long_words = F.filter(
            "words", lambda word: F.length(word) > MAX_FOLD_WORD_LENGTH
        )
        tokenized_df = self._folded(blocks_df).select(
            "doc_ids", "texts", "phrases", "tokens", long_words.alias("long_words")
        )
        assemble = partial(
            _assemble_blocks,
            docs.sparkSession.sparkContext.broadcast(self.ranks),
            common_files,
            finish,
        )
        return tokenized_df.mapInArrow(assemble, f"doc_id {id_type}, {output_schema}")

    def _pieces(self) -> pa.Array:
        """Return a lookup array from token id to bytes, with a trailing empty entry for unknown ids."""
        by_rank = {rank: piece for piece, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank, b"") for rank in range(self.size + 1)], pa.large_binary()
        )

    def _shipped_common_words(self, texts_df: DataFrame, limit: int) -> list[str]:
        """Distribute the most common ``words`` and their ``tokens`` to all executors, and return the file names.

        Words are ranked by the number of sampled blocks that contain them. The files are left in the shared
        directory because executors that start later also need to fetch them.
        """
        spark = texts_df.sparkSession
        sampled_df = (
            texts_df.select("text")
            .sample(_SAMPLE_FRACTION, seed=0)
            .mapInArrow(_extract_distinct_words, "word binary")
        )
        counts_df = (
            sampled_df.where(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
            .groupBy("word")
            .count()
        )
        common_df = (
            counts_df.orderBy(F.desc("count"))
            .limit(limit)
            .withColumn("lot", F.pmod(F.hash("word"), 256))
        )
        buckets_df = (
            spread(common_df, "lot")
            .groupBy("lot")
            .agg(F.collect_list("word").alias("words"))
        )
        path = new_scratch_path(spark, "common-words")
        with written_steps(spark):
            self._folded(materialize(buckets_df)).select(
                F.inline(F.arrays_zip("words", "tokens"))
            ).write.parquet(path)
        files = sorted(spark.read.parquet(path).inputFiles())
        for file in files:
            spark.sparkContext.addFile(file)
        return [file.rpartition("/")[2] for file in files]

    def _folded(self, df: DataFrame) -> DataFrame:
        """Add a ``tokens`` column with the token ids of each entry in ``words``."""
        tokens = let(
            F.col("ranks"),
            lambda ranks: F.transform(
                "words", lambda word: _MergeExpression(ranks, word).tokens()
            ),
        )
        return (
            df.withColumn("ranks", self._rank_map(df.sparkSession))
            .withColumn("tokens", tokens)
            .drop("ranks")
        )

    def _rank_map(self, spark: SparkSession) -> Column:
        """Bucket the ranks by CRC32 into many small maps, because a Spark map lookup is a linear scan."""
        buckets = [{} for _ in range(_RANK_BUCKETS)]
        for piece, rank in self.ranks.items():
            buckets[zlib.crc32(piece) % _RANK_BUCKETS][piece.hex().upper()] = (
                rank << _POSITION_BITS
            )
        return as_scalar_subquery(spark, buckets, "array<map<string, int>>")


def _decode_tokens(token_ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    data, offsets = arrays.to_utf8_buffers(
        token_bytes.take(
            np.where((ids >= 0) & (ids < len(token_bytes)), ids, len(token_bytes) - 1)
        )
    )
    return _to_binary_array(data, offsets[arrays.list_offsets(token_ids)])


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.from_utf8_buffers(data, offsets).cast(pa.binary())


@dataclass(frozen=True)
class _MergeExpression:
    """Builds the Spark expression that applies BPE merges to one ``word``.

    The fold state has one packed integer per part: the high bits hold the rank of merging it with the next part,
    and the low bits hold the position of its first byte. The minimum therefore identifies the next merge.
    A leading null and a trailing empty part act as sentinels, so no bounds checks are needed.
    """

    ranks: Column
    word: Column

    def tokens(self) -> Column:
        """Return the word's token ids, or null if it is longer than ``MAX_FOLD_WORD_LENGTH`` bytes."""
        length = F.length(self.word)
        byte_parts = F.transform(
            F.sequence(F.lit(1), length - 1),
            lambda position: self._part(position, F.lit(2)),
        )
        trailing_parts = (length + (_NO_MERGE + offset) for offset in (0, 1))
        initial_parts = F.concat(
            F.array(F.lit(None).cast("int")), byte_parts, F.array(*trailing_parts)
        )
        merged_ids = F.aggregate(
            F.sequence(F.lit(2), length),
            initial_parts,
            lambda parts, _: self._merge_next(parts),
            self._ids,
        )
        tokens = let(
            self._id(self.word),
            lambda token_id: F.when(token_id.isNull(), merged_ids).otherwise(
                F.array(token_id)
            ),
        )
        return F.when(length <= MAX_FOLD_WORD_LENGTH, tokens)

    def _merge_next(self, parts: Column) -> Column:
        def merge_at(index: Column) -> Column:
            prev_start, start, next_start, next_end = (
                _position(F.get(parts, index + offset)) for offset in (-2, -1, 1, 2)
            )
            updated_parts = F.array(
                self._part(prev_start, next_start - prev_start),
                self._part(start, next_end - start),
            )
            return F.concat(
                F.slice(parts, 1, index - 2),
                updated_parts,
                F.slice(parts, index + 2, MAX_FOLD_WORD_LENGTH),
            )

        def apply_merge(min_part: Column) -> Column:
            index = F.array_position(parts, min_part).cast("int")
            return F.when(min_part >= _NO_MERGE, parts).otherwise(let(index, merge_at))

        return let(F.array_min(parts), apply_merge)

    def _ids(self, parts: Column) -> Column:
        def get_token_id(part: Column, index: Column) -> Column:
            piece = F.substring(
                self.word, _position(part), F.get(parts, index + 2) - part
            )
            return let(piece, self._id)

        return F.transform(F.slice(parts, 2, F.size(parts) - 2), get_token_id)

    def _part(self, position: Column, merged_length: Column) -> Column:
        rank = let(F.substring(self.word, position, merged_length), self._rank)
        return F.coalesce(rank, F.lit(_NO_MERGE)).bitwiseOR(position)

    def _id(self, piece: Column) -> Column:
        return F.shiftright(self._rank(piece), _POSITION_BITS)

    def _rank(self, piece: Column) -> Column:
        return F.get(
            self.ranks, F.crc32(piece).bitwiseAND(_RANK_BUCKETS - 1).cast("int")
        )[F.hex(piece)]


def _position(part: Column) -> Column:
    return part.bitwiseAND(2**_POSITION_BITS - 1)


def _extract_distinct_words(batches: Batches) -> Batches:
    for block in arrays.text_chunks(batches, BLOCK_BYTES):
        yield pa.record_batch(
            {"word": _split_words(_split_phrases(block["text"]).vocabulary).vocabulary}
        )


def _read_column_from_files(files: list[str], column: str) -> pa.Array:
    tables = (
        pq.ParquetFile(SparkFiles.get(name)).read([column], use_threads=False)
        for name in files
    )
    return pa.concat_tables(tables)[column].combine_chunks()


def _index_blocks(block_bytes: int, common: list[str], batches: Batches) -> Batches:
    """Yield one dictionary-encoded row per block: texts as lists of phrase ids, and phrases as lists of word ids.

    Words from the ``common`` files take the lowest ids. The block's other words follow, and only those are
    stored in the row.
    """
    common_words = _read_column_from_files(common, "words")
    for block in arrays.text_chunks(batches, block_bytes):
        texts = _split_phrases(block["text"])
        phrases = _split_words(texts.vocabulary)
        vocab_indexes = (
            pc.index_in(common_words, phrases.vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = np.full(len(phrases.vocabulary), -1, np.int32)
        word_ids[vocab_indexes[vocab_indexes >= 0]] = np.flatnonzero(vocab_indexes >= 0)
        is_rare = word_ids < 0
        word_ids[is_rare] = len(vocab_indexes) + np.arange(is_rare.sum())
        rare_words = phrases.vocabulary.filter(is_rare)
        yield pa.record_batch(
            {
                "doc_ids": arrays.list_array(block["doc_id"], [0, len(block)]),
                "texts": [_compress_lists(texts.ids, texts.offsets)],
                "phrases": [_compress_lists(word_ids[phrases.ids], phrases.offsets)],
                "words": arrays.list_array(rare_words, [0, len(rare_words)]),
            }
        )
        pa.default_memory_pool().release_unused()


def _compress_lists(values: np.ndarray, offsets: np.ndarray) -> bytes:
    """Compress integer lists, splitting them into byte planes first because the high bytes vary little."""
    payload = np.concatenate([[len(offsets)], np.diff(offsets), values], dtype="<i4")
    return zstandard.compress(payload.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_lists(compressed: pa.BinaryScalar) -> pa.ListArray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_buffer()), np.uint8
    ).reshape(4, -1)
    payload = np.column_stack(tuple(byte_planes)).view("<i4").ravel()
    return arrays.list_array(
        payload[payload[0] :], arrays.lengths_to_offsets(payload[1 : payload[0]])
    )


def _split_words(phrases: pa.Array) -> Words:
    find_words = regex.compile(SPLIT_PATTERN).findall
    list_type = pa.list_(pa.binary())
    batch_slices = arrays.slices(pc.binary_length(phrases).to_numpy(), _ITEMS_PER_BATCH)
    matches = [
        pa.array(map(find_words, phrases[batch_slice].to_pylist()), list_type)
        for batch_slice in batch_slices
    ]
    return Words.of_lists(pa.chunked_array(matches, list_type).combine_chunks())


def _split_phrases(texts: pa.Array) -> Words:
    """Split texts into phrases before each space that is followed by non-whitespace.

    A ``SPLIT_PATTERN`` match always starts there, so each phrase can be pre-tokenized independently.
    """
    data, offsets = arrays.to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = data[:-1] == ord(" ")
    for lead_byte in _WHITESPACE_LEAD_BYTES:
        is_boundary[:-2] &= data[1:] != lead_byte
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(
        arrays.from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _assemble_blocks(
    ranks: Broadcast, common: list[str], finish: Postprocessor, batches: Batches
) -> Batches:
    common_tokens = _read_column_from_files(common, "tokens")
    for batch in batches:
        for block in batch.to_struct_array():
            doc_ids, tokens, long_words = (
                block[name].values for name in ("doc_ids", "tokens", "long_words")
            )
            texts = _decompress_lists(block["texts"])
            phrases = _decompress_lists(block["phrases"])
            if len(long_words):
                long_word_tokens = pa.array(
                    [
                        _merge_by_heap(word, ranks.value)
                        for word in long_words.to_pylist()
                    ],
                    tokens.type,
                )
                is_long = tokens.is_null().to_numpy(zero_copy_only=False)
                order = np.where(
                    is_long,
                    len(tokens) + np.cumsum(is_long) - 1,
                    np.arange(len(tokens)),
                )
                tokens = pa.concat_arrays([tokens, long_word_tokens]).take(order)
            phrase_tokens = _expand_indexes(
                phrases, pa.concat_arrays([common_tokens.cast(tokens.type), tokens])
            )
            for batch_slice in arrays.slices(
                pc.list_value_length(texts).to_numpy(), _ITEMS_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[batch_slice],
                        **finish(_expand_indexes(texts[batch_slice], phrase_tokens)),
                    }
                )
            pa.default_memory_pool().release_unused()


def _expand_indexes(indexes: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """For each row of ``indexes``, concatenate the lists it references in ``lookup``."""
    selected = lookup.take(indexes.flatten())
    return arrays.list_array(
        selected.flatten(), arrays.list_offsets(selected)[arrays.list_offsets(indexes)]
    )


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {start + 1: start for start in range(len(word))}
    heap = []

    def push_candidate(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (
                rank := ranks.get(word[start_by_end[boundary] : end_by_start[boundary]])
            )
            is not None
        ):
            heapq.heappush(
                heap, (rank, start_by_end[boundary], boundary, end_by_start[boundary])
            )

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
