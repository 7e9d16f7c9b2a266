"""URL allowlist and blocklist filtering, backed by memory-mapped arrays of sorted digests.

Spark sorts the rules by 64-bit xxhash and writes them as shards to shared storage. Each node memory-maps one copy,
so the index stays off-heap, is shared by all Python workers, and the rows being classified are never shuffled.
"""

import uuid
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.runtime import make_batch_udf, configure_session, with_struct_fields
from clickmill.llm.urls import ascii_lower, extract_host, extract_path
from clickmill.sources import files
from clickmill.sources.scratch import get_application_folder

VERDICTS = ("allow", "block")
RULES_PER_SHARD = 1_000_000

# Must match the seed of Spark's xxhash64 so that Spark and Python produce the same digests.
_SEED = 42


def _hash_keys(keys: pa.Array, bits: int) -> np.ndarray:
    key_bytes = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(key, _SEED) for key in key_bytes),
        np.uint64,
        len(key_bytes),
    )
    return hashes.view(np.int64) >> (64 - bits)


@lru_cache(maxsize=4096)
def _memory_map_shard(filename: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(SparkFiles.get(filename))).get_batch(0)


@dataclass(frozen=True)
class RuleIndex:
    """A sharded rule index: shard filenames (``None`` if empty) and the maximum label count of any rule's host.

    Each entry has a ``key`` and its ``digest``. Rule entries, keyed by the concatenated host and path, hold the
    ``verdict``. Host entries hold the ``path_lengths`` of that host's rules, in bytes.
    """

    shards: tuple[str | None, ...]
    max_labels: int
    digest_bits: int

    def _find(self, keys: pa.Array, field: str) -> tuple[np.ndarray, pa.Array | None]:
        """Return the positions of the keys found in the index and the ``field`` value of each matching entry."""
        digests = _hash_keys(keys, self.digest_bits)
        shard_ids = digests % len(self.shards)
        positions, values = [np.zeros(0, np.int64)], []
        for shard_id in np.unique(shard_ids):
            if self.shards[shard_id] is None:
                continue
            shard = _memory_map_shard(self.shards[shard_id])
            pending = np.flatnonzero(shard_ids == shard_id)
            shard_digests = shard["digest"].to_numpy()
            offsets = np.searchsorted(shard_digests, digests[pending])
            # Entries with the same digest are adjacent. Compare full keys to resolve hash collisions.
            while len(pending):
                same_hash = (offsets < len(shard_digests)) & (
                    shard_digests.take(offsets, mode="clip") == digests[pending]
                )
                pending = pending[same_hash]
                offsets = offsets[same_hash]
                same_key = pc.equal(
                    shard["key"].take(offsets), keys.take(pending)
                ).to_numpy(zero_copy_only=False)
                positions.append(pending[same_key])
                values.append(shard[field].take(offsets[same_key]))
                pending = pending[~same_key]
                offsets = offsets[~same_key] + 1
        return np.concatenate(positions), pa.concat_arrays(values) if values else None

    def match(self, hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching rule and its verdict for each URL. Both are ``None`` if no rule matches."""
        rules, verdicts = np.full((2, len(hosts)), None, object)
        best_lengths = np.full(len(hosts), -1)
        paths = paths.cast(pa.binary())
        for num_labels in range(1, self.max_labels + 1):
            domains = pc.extract_regex(
                hosts, rf"(?:^|\.)(?P<domain>(?:[^.]*\.){{{num_labels - 1}}}[^.]*)$"
            )
            valid_indices = np.flatnonzero(domains.is_valid())
            domains = domains.field("domain").cast(pa.binary())
            host_hits, path_lengths = self._find(
                domains.take(valid_indices), "path_lengths"
            )
            if not len(host_hits):
                continue
            url_indices = valid_indices[host_hits][
                pc.list_parent_indices(path_lengths).to_numpy()
            ]
            prefix_lengths = path_lengths.flatten().to_numpy()
            for prefix_length in np.unique(prefix_lengths).tolist():
                candidates = url_indices[prefix_lengths == prefix_length]
                prefixes = pc.binary_slice(paths.take(candidates), 0, prefix_length)
                keys = pc.binary_join_element_wise(
                    domains.take(candidates), prefixes, b""
                )
                rule_hits, verdict = self._find(keys, "verdict")
                if len(rule_hits):
                    rule = keys.take(rule_hits).cast(pa.string())
                    rows = candidates[rule_hits]
                    rule_lengths = pc.utf8_length(rule).to_numpy()
                    is_best = np.asarray(verdict.is_valid()) & (
                        rule_lengths >= best_lengths[rows]
                    )
                    best_lengths[rows[is_best]] = rule_lengths[is_best]
                    rules[rows[is_best]], verdicts[rows[is_best]] = (
                        np.asarray(rule)[is_best],
                        np.asarray(verdict)[is_best],
                    )
        return rules, verdicts


def _validate_rules(rules: DataFrame) -> DataFrame:
    def require(condition: Column, value: Column, message: str) -> Column:
        return F.when(condition, value).otherwise(
            F.raise_error(F.concat(F.lit(f"{message}: "), value))
        )

    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    return rules.where((F.col("host") != "") & verdict.isNotNull()).select(
        require(
            ~host.contains("/") & (F.length(host) <= 255), host, "not a host name"
        ).alias("host"),
        require(
            (path == "") | path.startswith("/"),
            path,
            "a rule's path must start with a slash",
        ).alias("path"),
        require(
            verdict.isin(*VERDICTS), verdict, "a verdict must be allow or block"
        ).alias("verdict"),
    )


def build_index(
    rules: DataFrame, rules_per_shard: int = RULES_PER_SHARD, digest_bits: int = 64
) -> RuleIndex:
    """Build an index from ``host``, ``path`` and ``verdict`` columns, valid for the lifetime of the application.

    A null path is treated as empty and matches every path. Rows without a host or verdict are skipped; malformed
    rows raise an error. If a rule has both verdicts, ``block`` takes precedence. Lowering ``digest_bits`` slows
    lookups but does not change the results.
    """
    spark = configure_session(rules.sparkSession)
    rules = _validate_rules(rules)
    rule_count, max_labels = rules.agg(
        F.count("*"), F.max(F.size(F.split("host", r"\.")))
    ).first()
    shard_count = max(1, ceil(rule_count / rules_per_shard))
    folder = files.to_uri(spark, get_application_folder(spark))

    def write_shard(entries: pa.Table) -> pa.Table:
        # Each task attempt writes a unique file, and only the successful attempt's filename is collected.
        filename = f"url-rules-{uuid.uuid4().hex}.arrow"
        fs, path = files.resolve_executor_path(f"{folder}/{filename}")
        sorted_entries = (
            entries.drop_columns("shard").sort_by("digest").combine_chunks()
        )
        with fs.open_output_stream(path) as stream, pa.ipc.new_file(
            stream, sorted_entries.schema
        ) as writer:
            writer.write_table(sorted_entries)
        return pa.table({"shard": entries["shard"][:1], "name": [filename]})

    rule_entries = rules.selectExpr(
        "concat(host, path) AS key", "verdict", "CAST(NULL AS int) AS path_length"
    )
    host_entries = rules.selectExpr(
        "host", "CAST(NULL AS string)", "octet_length(path)"
    )
    shard_files = dict(
        rule_entries.union(host_entries)
        .groupBy(F.col("key").cast("binary").alias("key"))
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("path_length").alias("path_lengths"),
        )
        .withColumn("digest", F.shiftright(F.xxhash64("key"), 64 - digest_bits))
        .withColumn("shard", F.pmod("digest", F.lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(write_shard, "shard long, name string")
        .collect()
    )
    for filename in shard_files.values():
        spark.sparkContext.addFile(f"{folder}/{filename}")
    return RuleIndex(
        tuple(map(shard_files.get, range(shard_count))), max_labels or 0, digest_bits
    )


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the matching ``rule``, and its ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host. If no rule matches, e.g. for a null URL or one without ``://``,
    the rule is null and the verdict is ``default``. Existing columns with these four names are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be allow or block, not {default!r}")
    match_udf = make_batch_udf(
        pages.sparkSession,
        "rule string, verdict string",
        lambda urls: index.match(*urls.flatten()),
    )
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    classified = with_struct_fields(parsed, match_udf(F.struct("host", "path")))
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
