"""Small-file compaction to limit the file count and manifest size of frequently updated tables."""

from collections.abc import Mapping
from dataclasses import replace

from carveout.sources.database import Version
from carveout.sources.merge import key_position

VERSIONS_PER_MERGE = 64
SMALL_PART_BYTES = 32 * 1024 * 1024
MERGED_FILE_BYTES = 128 * 1024 * 1024

# Maps each table to the key column used for file lookups, or to None if it is append-only.
CompactionSpec = Mapping[str, str | None]


def compact_small_parts(version: Version, spec: CompactionSpec) -> None:
    """Compact each table's small parts into one and publish the result as a new version.

    Rows and facts are unchanged. Call this after each change: it checks sizes only once every
    ``VERSIONS_PER_MERGE`` versions and skips parts of at least ``SMALL_PART_BYTES``. Keyed tables
    are range-partitioned into files with disjoint key ranges, so later changes touch few files.
    """
    if version.number % VERSIONS_PER_MERGE:
        return
    with version.revise() as draft:
        for table, key in spec.items():
            stored_table = version.stored(table)
            sizes = {
                p: version.database.files.size(version.locate(p))
                for p in stored_table.paths
            }
            small_parts = {
                path: size for path, size in sizes.items() if size < SMALL_PART_BYTES
            }
            if len(small_parts) < 2:
                continue
            df = version.read_files(table, small_parts)
            num_files = 1 + sum(small_parts.values()) // MERGED_FILE_BYTES
            if key:
                df = df.repartitionByRange(num_files, key_position(df, key))
            large_paths = tuple(
                path for path in stored_table.paths if path not in small_parts
            )
            draft.manifest.tables[table] = replace(stored_table, paths=large_paths)
            draft.append(table, df.coalesce(num_files))
        if draft.manifest.tables != version.manifest.tables:
            draft.publish()
