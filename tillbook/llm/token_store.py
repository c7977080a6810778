"""Store token ids in binary files, indexed by ``doc_id`` with a minimal perfect hash.

A store is a directory containing:

``ids/<first doc_id>.bin``
    A shard: its documents' token ids as raw little-endian integers, in ascending ``doc_id`` order.
``index/<part>.mph``
    An index partition: an 8-byte key count, the perfect hash pilots, then one record per slot.
``catalog/``
    A Parquet table listing the stored documents.
``store.json``
    The token id dtype and the number of index partitions. Written last, as the commit marker.

A document lookup takes three small reads from one index partition, regardless of store size.
Executors access the directory through ``pyarrow.fs``.
"""

import json
import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import perfect_hash
from tillbook.llm.arrays import to_binary_array, lengths_to_offsets, mix64
from tillbook.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_groups,
    map_partitions,
    compute_task_count,
    slice_text_batches,
)
from tillbook.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    encode_documents,
    get_smallest_id_dtype,
)
from tillbook.operators.joins import join_lookup
from tillbook.operators.running import add_running_aggregates, cumulative_sum
from tillbook.session import materialize
from tillbook.sources.files import HadoopFiles

# Index record fields. A shard is identified by its first doc_id; offset and start are token
# offsets within the shard and within the whole store, respectively.
_LOCATION_FIELDS = ("shard", "offset", "start", "n_tokens")
_INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _LOCATION_FIELDS)]
)
_KEY_COUNT_DTYPE = np.dtype("<i8")
_LOCATION_SCHEMA = "doc_id bigint, " + ", ".join(
    f"{name} bigint" for name in _LOCATION_FIELDS
)
_WRITTEN_DOCS_SCHEMA = (
    "doc_id bigint, part bigint, shard bigint, offset bigint, n_tokens bigint"
)
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A committed store, described by its directory, token id dtype and index partition count."""

    location: str
    id_type: str
    index_parts: int

    @classmethod
    def open(cls, location: str) -> "TokenStore":
        """Open a store. No Spark session is needed."""
        with _open_file(f"{location}/store.json") as file:
            return cls(location, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Look up a document's token ids in constant time. Return None if it is not stored."""
        fingerprint = _compute_fingerprints(np.array([doc_id], np.int64))
        with _open_file(self._index_file(self._parts_of(fingerprint)[0])) as index_file:
            num_slots = int(_read_array(index_file, _KEY_COUNT_DTYPE, 0)[0])
            bucket = perfect_hash.get_buckets(fingerprint, num_slots)[0]
            pilot = _read_array(
                index_file, perfect_hash.PILOT_DTYPE, _pilot_offset(bucket)
            )
            slot = perfect_hash.get_slots(fingerprint, pilot, max(num_slots, 1))[0]
            record = _read_array(
                index_file, _INDEX_RECORD_DTYPE, _record_offset(num_slots, slot)
            )
        if fingerprint[0] not in record["fingerprint"]:
            return None
        with _open_file(self._shard_file(record["shard"][0])) as shard_file:
            return self._read_ids(
                shard_file, record["offset"][0], record["n_tokens"][0]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.read.parquet(f"{self.location}/catalog").select("doc_id")

    def read(self, keys: DataFrame) -> DataFrame:
        """Fetch documents through the index, once per row of ``keys`` whose ``doc_id`` is stored.

        Returns:
            A DataFrame with ``doc_id``, ``start`` (the token count of all preceding documents),
            ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers).
        """
        requested_df = keys.select(
            F.col("doc_id").cast("bigint").alias("doc_id")
        ).dropna()
        routed_df = map_partitions(
            requested_df, self._route, "doc_id bigint, part bigint"
        )
        partitioned_df = routed_df.hint("rebalance", "part").sortWithinPartitions(
            "part"
        )
        # These rows are tiny but each expands to a full document, so AQE must not coalesce them.
        num_tasks = compute_task_count(keys.sparkSession)
        locations_df = (
            map_partitions(partitioned_df, self._locate, _LOCATION_SCHEMA)
            .repartition(
                num_tasks, "shard", F.expr(f"offset DIV {_IDS_PER_READ // 16}")
            )
            .sortWithinPartitions("shard", "offset")
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_partitions(locations_df, self._fetch, schema)

    def _route(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            yield {
                "doc_id": doc_ids,
                "part": self._parts_of(_compute_fingerprints(doc_ids)),
            }

    def _locate(self, batches: Batches) -> Iterator[Columns]:
        for part, part_batches in _group_sorted_batches(batches, "part"):
            with _open_file(self._index_file(part)) as index_file:
                num_slots = int(_read_array(index_file, _KEY_COUNT_DTYPE, 0)[0])
                num_buckets = perfect_hash.bucket_count(num_slots)
                pilots = _read_array(
                    index_file, perfect_hash.PILOT_DTYPE, _pilot_offset(0), num_buckets
                )
                records = _read_array(
                    index_file,
                    _INDEX_RECORD_DTYPE,
                    _record_offset(num_slots, 0),
                    num_slots,
                )
            for batch in part_batches if num_slots else ():
                doc_ids = batch["doc_id"].to_numpy()
                fingerprints = _compute_fingerprints(doc_ids)
                candidates = records[_compute_slots(fingerprints, pilots, num_slots)]
                is_stored = candidates["fingerprint"] == fingerprints
                locations = {
                    name: candidates[name][is_stored] for name in _LOCATION_FIELDS
                }
                yield {"doc_id": doc_ids[is_stored], **locations}

    def _fetch(self, batches: Batches) -> Iterator[Columns]:
        for shard, shard_batches in _group_sorted_batches(batches, "shard"):
            with _open_file(self._shard_file(shard)) as file:
                for batch in shard_batches:
                    chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // _IDS_PER_READ
                    for chunk in _split_batch(batch, chunk_ids):
                        yield {
                            "ids": self._read_documents(file, chunk),
                            **_batch_to_columns(chunk),
                        }

    def _read_documents(
        self, file: pa.NativeFile, locations: pa.RecordBatch
    ) -> pa.Array:
        """Read token ids for documents sorted by offset, merging adjacent ranges into one read."""
        offsets = locations["offset"].to_numpy()
        counts = locations["n_tokens"].to_numpy()
        range_starts = np.flatnonzero(offsets != np.append(-1, offsets + counts)[:-1])
        ranges = zip(offsets[range_starts], np.add.reduceat(counts, range_starts))
        ids = np.concatenate(
            [self._read_ids(file, offset, count) for offset, count in ranges]
        )
        return to_binary_array(ids, lengths_to_offsets(counts))

    def _read_ids(self, file: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        dtype = np.dtype(self.id_type)
        ids = _read_array(file, dtype, offset * dtype.itemsize, count)
        if len(ids) < count:
            raise OSError(f"a shard of {self.location} is shorter than its index says")
        return ids.astype(TOKEN_ID_DTYPE)

    def _write_shard(
        self, batches: Batches, tokenizer_path: str, end_id: int
    ) -> Iterator[Columns]:
        """Write one sorted partition as a shard and yield the location of each document."""
        slices = _deduplicate_sorted_ids(slice_text_batches(batches))
        if (batch := next(slices, None)) is None:
            return
        shard = batch["doc_id"][0].as_py()
        tokens_written = 0
        with _create_file_atomically(self._shard_file(shard)) as file:
            while batch is not None:
                ids, counts = encode_documents(batch["text"], tokenizer_path, end_id)
                file.write(ids.astype(self.id_type).tobytes())
                doc_ids = batch["doc_id"].to_numpy()
                yield {
                    "doc_id": doc_ids,
                    "part": self._parts_of(_compute_fingerprints(doc_ids)),
                    "shard": np.full(len(batch), shard),
                    "offset": tokens_written + lengths_to_offsets(counts)[:-1],
                    "n_tokens": counts,
                }
                tokens_written += len(ids)
                batch = next(slices, None)

    def _write_index_part(self, entries: pa.Table) -> Columns:
        part = entries["part"][0].as_py()
        entries = entries.drop_null()
        entries = entries.sort_by("doc_id")
        fingerprints = _compute_fingerprints(entries["doc_id"].to_numpy())
        pilots = perfect_hash.find_pilots(fingerprints)
        records = np.zeros(len(fingerprints), _INDEX_RECORD_DTYPE)
        slots = _compute_slots(fingerprints, pilots, len(fingerprints))
        records["fingerprint"][slots] = fingerprints
        for name in _LOCATION_FIELDS:
            records[name][slots] = entries[name].to_numpy()
        with _create_file_atomically(self._index_file(part)) as file:
            for section in (
                np.array(len(fingerprints), _KEY_COUNT_DTYPE),
                pilots,
                records,
            ):
                file.write(section.tobytes())
        return {"part": [part]}

    def _parts_of(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints % np.uint64(self.index_parts)).view(np.int64)

    def _index_file(self, part: int) -> str:
        return f"{self.location}/index/{part:08d}.mph"

    def _shard_file(self, first_doc_id: int) -> str:
        return f"{self.location}/ids/{first_doc_id:020d}.bin"


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    *,
    end_id: int = 2,
    shard_docs: int = 8192,
    index_part_docs: int = 65_536,
) -> TokenStore:
    """Tokenize each document, append ``end_id``, and write a new store at ``location``.

    Shards hold about ``shard_docs`` documents, or more once the shard count reaches the number of
    shuffle partitions. Index partitions hold about ``index_part_docs``. File writes are atomic
    and idempotent: a retried task writes identical bytes.

    A null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` are dropped.
    Rows are deduplicated by ``doc_id``, keeping the text that sorts first. Other columns are
    ignored, and empty input produces an empty store.

    Raises:
        FileExistsError: If ``location`` exists.
    """
    spark = docs.sparkSession
    files = HadoopFiles(spark, location)
    if files.exists(""):
        raise FileExistsError(location)
    files.make_folder("ids")
    files.make_folder("index")

    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    num_rows = max(docs.count(), 1)
    num_shards = compute_task_count(spark, num_rows, shard_docs)
    metadata = {
        "id_type": get_smallest_id_dtype(tokenizer_path, end_id).str,
        "index_parts": math.ceil(num_rows / index_part_docs),
    }
    store = TokenStore(files.root, **metadata)

    sorted_df = docs.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    written_df = map_partitions(
        sorted_df,
        lambda batches: store._write_shard(batches, tokenizer_path, end_id),
        _WRITTEN_DOCS_SCHEMA,
    )
    written_df.write.parquet(f"{store.location}/catalog")
    catalog_df = spark.read.parquet(f"{store.location}/catalog")

    shard_sizes = catalog_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    running_totals = add_running_aggregates(
        shard_sizes, [], ["shard"], through=cumulative_sum("size")
    )
    shard_offsets = materialize(
        running_totals.selectExpr("shard", "through - size AS before")
    )
    locations_df = join_lookup(
        catalog_df, shard_offsets, "shard", lookup_rows=num_shards
    )
    # Add a placeholder row per index partition so that empty partitions still get a file.
    placeholder_df = spark.range(store.index_parts).toDF("part")
    entries_df = locations_df.withColumn(
        "start", F.expr("before + offset")
    ).unionByName(placeholder_df, True)
    map_groups(entries_df, ["part"], store._write_index_part, "part bigint").count()

    files.publish_text("store.json", json.dumps(metadata))
    return store


def _compute_fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Hash ``doc_ids`` without collisions, so a missing key never gives a false positive."""
    return mix64(doc_ids.view(np.uint64))


def _compute_slots(keys: np.ndarray, pilots: np.ndarray, num_slots: int) -> np.ndarray:
    return perfect_hash.get_slots(
        keys, pilots[perfect_hash.get_buckets(keys, num_slots)], num_slots
    )


def _pilot_offset(bucket: int) -> int:
    return _KEY_COUNT_DTYPE.itemsize + bucket * perfect_hash.PILOT_DTYPE.itemsize


def _record_offset(num_slots: int, slot: int) -> int:
    return (
        _pilot_offset(perfect_hash.bucket_count(num_slots))
        + slot * _INDEX_RECORD_DTYPE.itemsize
    )


def _deduplicate_sorted_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    previous_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        is_first = np.append(doc_ids[0] != previous_id, doc_ids[1:] != doc_ids[:-1])
        previous_id = doc_ids[-1]
        if is_first.any():
            yield batch.filter(is_first)


def _group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, Batches]]:
    """Group the rows of sorted batches by the value of ``column``."""
    chunks = (
        chunk
        for batch in batches
        for chunk in _split_batch(batch, batch[column].to_numpy())
    )
    return groupby(chunks, lambda chunk: chunk[column][0].as_py())


def _split_batch(batch: pa.RecordBatch, sorted_keys: np.ndarray) -> Batches:
    _, starts, counts = np.unique(sorted_keys, return_index=True, return_counts=True)
    return map(batch.slice, starts, counts)


def _batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.column_names, batch.columns))


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int = 1
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlparse(location).scheme in ("", "file"):
        path = location.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _open_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def _create_file_atomically(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file unique to this attempt, then rename it on success."""
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, path)
