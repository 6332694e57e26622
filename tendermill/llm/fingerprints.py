"""Document fingerprints as invertible Bloom lookup tables, using only built-in Spark expressions.

Each paragraph's digest is added to three cells of a small table. Subtracting the tables of two
versions cancels out all shared paragraphs, and peeling then recovers the ones that differ
(Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?", 2011). If too many differ,
peeling stalls and both versions are sketched again in wider tables, so the result is exact.

A table is stored as a sorted array of its non-empty cells. Each cell holds its index (``place``),
its digest ``count``, the XOR of the digests (``digests``) and of their checksums (``checks``).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm.steps import columns_except
from tendermill.operators.reshape import named

# Number of equal-width sections per table. Each digest hashes to one cell in every section.
SECTIONS = 3
WIDTH = 16

_WIDTH_GROWTH_FACTOR = 4
_MAX_RETRIES = 13
_MAX_PEELS = 40

_CELL_SCHEMA = "struct<place: long, count: int, digests: long, checks: int>"


def split_paragraphs(text: Column) -> Column:
    """Split text into trimmed, non-blank lines. Null text returns an empty array."""
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    return F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r"))), ""
    )


def build_sketch(text: Column, width: int = WIDTH) -> Column:
    """Build a struct of a text's distinct paragraph ``digests`` and their lookup ``table``."""
    digests = F.array_distinct(
        F.transform(split_paragraphs(text), lambda line: F.xxhash64(line))
    )
    return _let(
        digests,
        lambda hashes: F.struct(
            *named(
                digests=hashes,
                table=_sum_entries(_digest_entries(hashes, 1, F.lit(width))),
            )
        ),
    )


def format_table(table: Column) -> Column:
    """Serialize a table to a string whose length is bounded by the table width.

    An empty table serializes to an empty string.
    """

    def format_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":", cell["place"], cell["count"], cell["digests"], cell["checks"]
        )

    return F.array_join(F.transform(table, format_cell), " ")


def parse_table(fingerprint: Column) -> Column:
    """Parse a table serialized by ``format_table``."""

    def parse_cell(text: Column) -> Column:
        return F.struct(*(F.split(text, ":")[field] for field in range(4))).cast(
            _CELL_SCHEMA
        )

    return F.transform(F.array_remove(F.split(fingerprint, " "), ""), parse_cell)


def subtract_and_peel(old: Column, new: Column, width: int = WIDTH) -> Column:
    """Decode the ``removed`` and ``added`` digests using only the two tables.

    Undecoded cells are returned in ``left``. The two lists are complete if ``left`` is empty.
    """
    negated = F.transform(new, lambda cell: cell.withField("count", -cell["count"]))
    return _peel(_sum_entries(F.concat(old, negated)), F.lit(width).cast("long"))


def difference(old: Column, new: Column, width: int = WIDTH) -> Column:
    """Diff two sketches, returning ``removed`` and ``added`` digests, ``width`` and ``likeness``.

    ``width`` is the table width at which decoding succeeded. ``likeness`` is the Jaccard similarity
    of the paragraph sets, or 1 if both are empty.
    """

    def compare(sketches: Column) -> Column:
        before, after = sketches["old"], sketches["new"]

        def retry(attempt: Column) -> Column:
            new_width = attempt["width"] * _WIDTH_GROWTH_FACTOR
            entries = _digest_entries(before["digests"], 1, new_width), _digest_entries(
                after["digests"], -1, new_width
            )
            return _peel(_sum_entries(F.concat(*entries)), new_width)

        def summarize(attempt: Column) -> Column:
            old_size = F.size(before["digests"])
            intersection = old_size - F.size(attempt["removed"])
            union = old_size + F.size(attempt["added"])
            fields = {name: attempt[name] for name in ("removed", "added", "width")}
            jaccard = F.coalesce(F.try_divide(intersection, union), F.lit(1.0))
            decode_error = F.raise_error(
                "No table was wide enough to recover a difference"
            )
            summary = F.struct(*named(**fields, likeness=jaccard))
            return F.when(F.size(attempt["left"]) == 0, summary).otherwise(decode_error)

        initial = subtract_and_peel(before["table"], after["table"], width)
        final = _iterate_while(
            initial, lambda attempt: F.size(attempt["left"]) > 0, retry, _MAX_RETRIES
        )
        return _let(final, summarize)

    return _let(F.struct(*named(old=old, new=new)), compare)


def compare_versions(
    versions: DataFrame, old_column: str, new_column: str, width: int = WIDTH
) -> DataFrame:
    """Add both fingerprints, the ``removed`` and ``added`` paragraphs, and the ``likeness`` score.

    Texts are compared in full, and null is treated as empty. Paragraph order and duplicate
    paragraphs are ignored. Rows are processed independently, so duplicate rows and empty input need
    no special handling. Existing columns with the same names as the output columns are replaced.
    """
    old, new = F.col(old_column), F.col(new_column)

    def find_paragraphs(text: Column, digests: Column) -> Column:
        lines = F.array_distinct(split_paragraphs(text))
        return F.filter(lines, lambda line: F.array_contains(digests, F.xxhash64(line)))

    def build_result(before: Column, after: Column) -> Column:
        return _let(
            difference(before, after, width),
            lambda diff: F.struct(
                *named(
                    old_fingerprint=format_table(before["table"]),
                    new_fingerprint=format_table(after["table"]),
                    removed=find_paragraphs(old, diff["removed"]),
                    added=find_paragraphs(new, diff["added"]),
                    likeness=diff["likeness"],
                )
            ),
        )

    sketches = F.array(build_sketch(old, width), build_sketch(new, width))
    results = F.inline(
        F.array(_let(sketches, lambda pair: build_result(pair[0], pair[1])))
    )
    return versions.select(
        *columns_except(versions, *versions.select(results).columns), results
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside lambdas, Spark would re-evaluate it per use."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _iterate_while(
    state: Column,
    condition: Callable[[Column], Column],
    step: Callable[[Column], Column],
    max_iterations: int,
) -> Column:
    """Apply ``step`` to ``state`` while ``condition`` holds, at most ``max_iterations`` times."""
    iterations = F.sequence(F.lit(1), F.lit(max_iterations))
    return F.aggregate(
        iterations,
        state,
        lambda acc, _: F.when(condition(acc), step(acc)).otherwise(acc),
    )


def _make_cell(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(*named(place=index, count=count, digests=digests, checks=checksums))


def _digest_entries(digests: Column, sign: int, width: Column) -> Column:
    """Build the cell entries that insert each digest into a table, or delete it if sign is -1."""

    def to_entries(digest: Column) -> Column:
        indices = (
            n * width + F.pmod(F.xxhash64(digest, F.lit(n)), width)
            for n in range(SECTIONS)
        )
        return F.array(
            *(
                _make_cell(index, F.lit(sign), digest, F.hash(digest))
                for index in indices
            )
        )

    return F.flatten(F.transform(digests, to_entries))


def _sum_entries(entries: Column) -> Column:
    """Aggregate entries by cell into a table. Sorting keeps the cost independent of table width."""

    def add(acc: Column, entry: Column) -> Column:
        digests, checksums = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")
        )
        return _make_cell(
            acc["place"], acc["count"] + entry["count"], digests, checksums
        )

    def aggregate_sorted(ordered: Column) -> Column:
        def mark_run_start(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["place"].eqNullSafe(F.get(ordered, index - 1)["place"]), index
            )

        def sum_runs(starts: Column) -> Column:
            def sum_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(ordered))
                rest = F.slice(ordered, start + 2, end - start - 1)
                return F.aggregate(rest, F.get(ordered, start), add)

            return F.transform(starts, sum_run)

        return _let(
            F.filter(F.transform(ordered, mark_run_start), lambda i: i.isNotNull()),
            sum_runs,
        )

    cells = _let(F.sort_array(entries), aggregate_sorted)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))


def _peel(table: Column, width: Column) -> Column:
    """Decode a table by removing digests found in pure (single-digest) cells until none remain."""

    def find_pure_digests(cells: Column, sign: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == sign) & (F.hash(cell["digests"]) == cell["checks"])

        return F.array_distinct(F.filter(cells, is_pure)["digests"])

    def make_state(
        remaining: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        return F.struct(
            *named(
                left=remaining,
                removed=removed,
                added=added,
                width=width,
                moving=made_progress,
            )
        )

    def peel_once(state: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            inverse_entries = F.concat(
                _digest_entries(removed, -1, width), _digest_entries(added, 1, width)
            )
            return make_state(
                _sum_entries(F.concat(state["left"], inverse_entries)),
                F.concat(state["removed"], removed),
                F.concat(state["added"], added),
                F.size(removed) + F.size(added) > 0,
            )

        return _let(
            F.array(
                find_pure_digests(state["left"], 1),
                find_pure_digests(state["left"], -1),
            ),
            remove_digests,
        )

    def should_continue(state: Column) -> Column:
        return state["moving"] & (F.size(state["left"]) > 0)

    empty_array = F.array().cast("array<long>")
    initial_state = make_state(table, empty_array, empty_array, F.lit(True))
    return _iterate_while(initial_state, should_continue, peel_once, _MAX_PEELS)
