"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011), using only SQL functions.

A paragraph is a non-blank line. Each distinct paragraph's digest is inserted into three of a sketch's 48 cells.
Subtracting the sketches of two versions cancels any number of shared digests, and peeling the pure cells (those with a
single digest) recovers the rest. This decodes up to about 30 differences. If decoding fails, both versions are split
into four partitions by two digest bits and each is sketched separately, repeating only for partitions that still fail.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm.words import WHITE_SPACE

_TABLES, _TABLE_BITS, _SPLIT_BITS = 3, 4, 2
SKETCH_CELLS = _TABLES * 2**_TABLE_BITS
_CELL_SCHEMA = "struct<n: int, digest: bigint, check: int>"


def paragraph_digests(text: Column) -> Column:
    """Return the 64-bit digests of a text's distinct trimmed paragraphs. Null text gives an empty array."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(WHITE_SPACE)),
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def sketch(digests: Column) -> Column:
    """Build a sketch of a set of digests. Each cell holds a count ``n`` and the XORs of its digests and checksums."""
    empty = F.array_repeat(
        _make_cell(F.lit(0), F.lit(0).cast("bigint"), F.lit(0)), SKETCH_CELLS
    )
    return _update_sketch(
        empty,
        F.transform(
            digests, lambda digest: _make_cell(F.lit(1), digest, F.hash(digest))
        ),
        1,
    )


def serialize_sketch(cells: Column) -> Column:
    """Serialize a sketch as comma-separated cells, each empty or ``n:digest:check`` with the last two in hex."""

    def format_cell(cell: Column) -> Column:
        parts = (
            cell["n"],
            F.hex(cell["digest"]),
            F.hex(cell["check"].bitwiseAND(2**32 - 1)),
        )
        return F.when(cell["n"] > 0, F.concat_ws(":", *parts)).otherwise("")

    return F.array_join(F.transform(cells, format_cell), ",")


def deserialize_sketch(fingerprint: Column) -> Column:
    """Parse a string produced by :func:`serialize_sketch` back into a sketch."""

    def parse_cell(parts: Column) -> Column:
        digest, checksum = (
            F.conv(parts[index], 16, -10).cast("bigint") for index in (1, 2)
        )
        return _make_cell(
            parts[0].cast("int"),
            digest,
            F.shiftright(F.shiftleft(checksum, 32), 32).cast("int"),
        )

    filled = F.transform(
        F.split(fingerprint, ","),
        lambda text: F.when(text == "", "0:0:0").otherwise(text),
    )
    return F.transform(filled, lambda text: parse_cell(F.split(text, ":")))


def subtract_and_peel(left: Column, right: Column) -> Column:
    """Decode the difference of two sketches into a struct of the differences ``found`` and a ``complete`` flag.

    Each difference is a cell with one ``digest``. Its ``n`` is 1 if only in ``left`` and -1 if only in ``right``.
    """

    def make_state(cells: Column, found: Column) -> Column:
        def with_pure_cells(residual: Column) -> Column:
            pure = F.filter(
                residual,
                lambda cell: (F.abs(cell["n"]) == 1)
                & (F.hash(cell["digest"]) == cell["check"]),
            )
            return F.struct(
                residual.alias("cells"), pure.alias("pure"), found.alias("found")
            )

        return _let(cells, with_pure_cells)

    def peel(acc: Column, _: Column) -> Column:
        def remove_pure_cells(pure: Column) -> Column:
            return make_state(
                _update_sketch(acc["cells"], pure, -1), F.concat(acc["found"], pure)
            )

        return F.when(
            F.size(acc["pure"]) > 0,
            _let(F.array_distinct(acc["pure"]), remove_pure_cells),
        ).otherwise(acc)

    def finalize(acc: Column) -> Column:
        complete = F.forall(
            acc["cells"],
            lambda cell: (cell["n"] == 0)
            & (cell["digest"] == 0)
            & (cell["check"] == 0),
        )
        return F.struct(acc["found"].alias("found"), complete.alias("complete"))

    difference = F.zip_with(
        left,
        right,
        lambda left_cell, right_cell: _combine_cells(left_cell, right_cell, -1),
    )
    return F.aggregate(
        _index_sequence(SKETCH_CELLS),
        make_state(difference, _empty_cell_array()),
        peel,
        finalize,
    )


def version(text: Column) -> Column:
    """Return the struct needed to compare a text: its paragraph ``digests`` and the ``cells`` of their sketch."""
    return _let(
        paragraph_digests(text),
        lambda digests: F.struct(
            digests.alias("digests"), sketch(digests).alias("cells")
        ),
    )


def diff_versions(left: Column, right: Column) -> Column:
    """Return all differences between two :func:`version` columns, partitioning and retrying if decoding fails."""

    def make_partition(left_digests: Column, right_digests: Column) -> Column:
        return F.struct(left_digests.alias("one"), right_digests.alias("other"))

    def try_decode(partition: Column) -> Column:
        peeled = subtract_and_peel(sketch(partition["one"]), sketch(partition["other"]))
        return F.struct(partition.alias("part"), peeled.alias("peeled"))

    def retry_failed(acc: Column, shift: Column) -> Column:
        def filter_by_bits(digests: Column, partition_id: Column) -> Column:
            return F.filter(
                digests,
                lambda digest: _extract_bits(digest, shift, _SPLIT_BITS)
                == partition_id,
            )

        def split_partition(failed: Column) -> Column:
            ids = _index_sequence(2**_SPLIT_BITS)
            return F.transform(
                ids,
                lambda i: make_partition(
                    filter_by_bits(failed["one"], i), filter_by_bits(failed["other"], i)
                ),
            )

        def merge_results(results: Column) -> Column:
            failed = F.filter(results, lambda result: ~result["peeled"]["complete"])[
                "part"
            ]
            found = F.flatten(
                F.filter(results["peeled"], lambda peeled: peeled["complete"])["found"]
            )
            return F.struct(
                failed.alias("failed"), F.concat(acc["found"], found).alias("found")
            )

        attempts = F.transform(
            F.flatten(F.transform(acc["failed"], split_partition)), try_decode
        )
        return F.when(
            F.size(acc["failed"]) > 0, _let(attempts, merge_results)
        ).otherwise(acc)

    initial = F.struct(
        F.array(make_partition(left["digests"], right["digests"])).alias("failed"),
        _empty_cell_array().alias("found"),
    )
    shifts = F.sequence(F.lit(_TABLES * _TABLE_BITS), F.lit(63), F.lit(_SPLIT_BITS))
    retried = F.aggregate(shifts, initial, retry_failed)["found"]
    first_attempt = subtract_and_peel(left["cells"], right["cells"])
    return _let(
        first_attempt,
        lambda peeled: F.when(peeled["complete"], peeled["found"]).otherwise(retried),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two versions' paragraph sets from their differences; 1 if both are empty."""
    total = F.size(left["digests"]) + F.size(right["digests"])
    return _let(
        F.size(diff_versions(left, right)),
        lambda n: F.when(total > 0, (total - n) / (total + n)).otherwise(1.0),
    )


def compare_versions(df: DataFrame, other_cols: Sequence[str] = ()) -> DataFrame:
    """Fingerprint each row's full ``text`` and compare it with the versions in the text columns ``other_cols``.

    Returns ``doc_id``, the text columns and ``fingerprint``, plus ``<name>_fingerprint`` and ``near_<name>`` (the
    :func:`jaccard_similarity`) for each other version. Equal texts have equal fingerprints, and null text is treated as
    empty. Rows are processed independently, so duplicates and null ids are preserved and there is no shuffle.
    """
    input_cols = ["doc_id", "text", *other_cols]
    sketched = df.select(
        *input_cols,
        *(version(F.col(name)).alias(f"{name}_version") for name in input_cols[1:]),
    )
    base_version = F.col("text_version")
    return sketched.select(
        *input_cols,
        serialize_sketch(base_version["cells"]).alias("fingerprint"),
        *(
            serialize_sketch(F.col(f"{name}_version.cells")).alias(
                f"{name}_fingerprint"
            )
            for name in other_cols
        ),
        *(
            jaccard_similarity(base_version, F.col(f"{name}_version")).alias(
                f"near_{name}"
            )
            for name in other_cols
        ),
    )


def changed_paragraphs(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Return each row's ``doc_id`` and the sorted paragraph digests ``removed`` and ``added`` between two text columns.

    Null text is treated as empty. Rows are processed independently, so duplicates and null ids are preserved.
    """
    versions = df.select(
        "doc_id",
        version(F.col(old_col)).alias("old"),
        version(F.col(new_col)).alias("new"),
    )
    diffs = versions.select(
        "doc_id", diff_versions(F.col("old"), F.col("new")).alias("found")
    )
    return diffs.selectExpr(
        "doc_id",
        "sort_array(filter(found, cell -> cell.n > 0).digest) AS removed",
        "sort_array(filter(found, cell -> cell.n < 0).digest) AS added",
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _index_sequence(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))


def _extract_bits(digest: Column, shift: Column, num_bits: int) -> Column:
    return (
        F.call_function("shiftright", digest, shift)
        .bitwiseAND(2**num_bits - 1)
        .cast("int")
    )


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(count.alias("n"), digest.alias("digest"), checksum.alias("check"))


def _empty_cell_array() -> Column:
    return F.array().cast(f"array<{_CELL_SCHEMA}>")


def _combine_cells(left: Column, right: Column, sign: int) -> Column:
    digest, checksum = (
        left[name].bitwiseXOR(right[name]) for name in ("digest", "check")
    )
    return _make_cell(left["n"] + sign * right["n"], digest, checksum)


def _update_sketch(cells: Column, entries: Column, sign: int) -> Column:
    """Add or subtract each entry (a single-digest cell) at its position in each of the sketch's hash tables."""

    def with_position_mask(entry: Column) -> Column:
        flags = []
        for table in range(_TABLES):
            position = table * 2**_TABLE_BITS + _extract_bits(
                entry["digest"], F.lit(table * _TABLE_BITS), _TABLE_BITS
            )
            flags.append(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            )
        return F.struct(entry.alias("entry"), sum(flags).alias("places"))

    def apply_updates(updates: Column) -> Column:
        def update_cell(cell: Column, position: Column) -> Column:
            def merge(acc: Column, update: Column) -> Column:
                maps_to_cell = F.getbit(update["places"], position) == 1
                return F.when(
                    maps_to_cell, _combine_cells(acc, update["entry"], sign)
                ).otherwise(acc)

            return F.aggregate(updates, cell, merge)

        return F.transform(cells, update_cell)

    return _let(F.transform(entries, with_position_mask), apply_updates)
