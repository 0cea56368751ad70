"""Find and replace many ids at once in the text of framed lines.

Testing every id against every line would be O(lines * ids). Instead, a regex prefilter extracts a
few candidate substrings from each line, and an equi-join keeps those that match an id. Only the
*body* of each valid line, the text after the timestamp, is searched.
"""

from collections.abc import Callable, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfeed.feeds import FRAMED
from fleetfeed.functions import frames
from fleetfeed.operators import parsing
from fleetfeed.operators.lookup import JoinType, LookupTable
from fleetfeed.operators.ordering import partition_by_line_range
from fleetfeed.operators.rows import project_once

LETTER_OR_NUMBER = r"[\p{L}\p{N}]"

# Number of leading positions at which a candidate must have the same character as some id.
PREFILTER_POSITIONS = 10

# A candidate must also share a prefix of this length with an id, so that a few junk ids cannot
# defeat the prefilter. All non-ASCII characters are treated as one to bound the number of prefixes.
PREFIX_LENGTH = 3
_OTHER_CHAR_PLACEHOLDER = ","

# A *stem* is an id prefix used to look up the possible lengths of ids that start with it. If the id
# table is too large to broadcast, stems are capped at this length to keep their cardinality low.
STEM_LENGTH = 5

_LINE_KEY = ("src_file", "line_id")
_NEVER_MATCH = "(?!)"

# Java lookbehind only steps by code point if the pattern contains a literal character above U+FFFF.
_ANY_CHARACTER = "[\\x00-\U0010ffff]"

# `found` is sorted by start, then longest first. Drop matches that overlap the last one kept.
_DROP_OVERLAPS_SQL = """if(
    array_contains(transform(found, (id, no) -> id.start < get(found, no - 1).stop), true),
    aggregate(found, slice(found, 1, 1), (kept, id) ->
        if(id.start < element_at(kept, -1).stop, kept, array_append(kept, id))),
    found)"""

# A gap is the text between the end of one match and the start of the next.
_GAPS_SQL = """zip_with(
    array_prepend(found.stop, 1), array_append(found.start, length(body) + 1),
    (start, stop) -> substr(body, start, stop - start))"""


class IdSearch:
    """Search for each `device_id` in `entries` within the lines that match its `scope` columns.

    Ids must be non-empty and must not contain a log delimiter (`*` or a comma).
    """

    def __init__(self, entries: DataFrame, scope: Sequence[str] = ()):
        char_set_exprs = (
            f"collect_set(substr(device_id, {i + 1}, 1))"
            for i in range(PREFILTER_POSITIONS)
        )
        prefix = F.substring("device_id", 1, PREFIX_LENGTH)
        self._scope = list(scope)
        self._table = LookupTable.of(
            entries,
            lengths=F.collect_set(F.length("device_id")),
            alphabets=F.expr(f"array({', '.join(char_set_exprs)})"),
            openings=F.collect_set(
                F.regexp_replace(prefix, r"\P{ASCII}", _OTHER_CHAR_PLACEHOLDER)
            ),
        )
        lengths = self._table.measures["lengths"] or [0]
        char_sets = self._table.measures["alphabets"][: min(lengths)]
        first_class, *other_classes = [*map(_character_class, char_sets)] or [
            _NEVER_MATCH
        ]
        prefix_pattern = _prefix_trie_regex(sorted(self._table.measures["openings"]))
        self._first_character = f"{first_class}(?={''.join(other_classes)})(?<=(?={prefix_pattern}){_ANY_CHARACTER})"
        self._longest = max(lengths)
        self._stem_length = (
            min(lengths) if self._table.is_small else min(*lengths, STEM_LENGTH)
        )

    def hits(self, lines: DataFrame) -> DataFrame:
        """Return one row per id occurrence, including overlapping matches.

        Each row has the `line_id`, the entry's columns and the characters `before` and `after` the
        id. `after` is empty at the end of a line.
        """
        context_pattern = F.lit(
            f"(?s)(?=(.{self._first_character}.{{0,{self._longest}}}))."
        )
        search_text = F.substr("raw_line", F.lit(frames.HEADER_TIME_LENGTH))
        contexts = F.regexp_extract_all(search_text, context_pattern, 1)
        candidates = (
            parsing.filter_good_lines(lines, FRAMED)
            .select(*_LINE_KEY, F.explode_outer(contexts).alias("context"))
            .selectExpr(
                *_LINE_KEY, "left(context, 1) AS before", "substr(context, 2) AS window"
            )
        )
        next_char = F.expr("substr(window, length(device_id) + 1, 1)")
        return self._ids_that_begin(candidates, "inner").withColumn("after", next_char)

    def cut_at_ids(self, lines: DataFrame, *, n_ranges: int | None = None) -> DataFrame:
        """Split each line body into the matched `old_ids`, in order, and the `gaps` around them.

        Overlaps are resolved by leftmost-longest match. `replacements` holds the `replacement`
        value of each matched entry. The result is split into `n_ranges` ranges with
        `partition_by_line_range`, which is the only shuffle of the text.
        """
        return self._cut(lines, self._first_character, self._ids_that_begin, n_ranges)

    def cut_at_tokens(self, lines: DataFrame) -> DataFrame:
        """Like `cut_at_ids`, but only match ids with no adjacent letter or number."""
        token_start_pattern = (
            f"{self._first_character}(?<!{LETTER_OR_NUMBER}{_ANY_CHARACTER})"
        )
        return self._cut(lines, token_start_pattern, self._ids_that_fill, n_ranges=None)

    def _ids_that_begin(self, candidates: DataFrame, how: JoinType) -> DataFrame:
        """Join each `window` to the ids it starts with, trying only the id lengths for its stem."""

        def get_lengths_by_stem(entries: DataFrame) -> DataFrame:
            stem = F.substring("device_id", 1, self._stem_length).alias("stem")
            return entries.select(
                *self._scope, stem, F.length("device_id").alias("n")
            ).distinct()

        stem_lookup = self._table.narrowed(get_lengths_by_stem)
        if not stem_lookup.is_small:
            stem_lookup = LookupTable.of(stem_lookup.entries)
        with_stem = candidates.withColumn(
            "stem", F.substring("window", 1, self._stem_length)
        )
        candidate_ids = stem_lookup.attach(
            with_stem, [*self._scope, "stem"], how
        ).selectExpr(
            "* EXCEPT (stem, n)",
            "if(n <= length(window), left(window, n), NULL) AS device_id",
        )
        return self._table.attach(candidate_ids, [*self._scope, "device_id"], how)

    def _ids_that_fill(self, candidates: DataFrame, how: JoinType) -> DataFrame:
        """Join each `window` to the id that exactly matches its first token."""
        token = F.regexp_extract("window", f"{LETTER_OR_NUMBER}++", 0)
        candidate_ids = candidates.withColumn("device_id", token)
        return self._table.attach(candidate_ids, [*self._scope, "device_id"], how)

    def _cut(
        self,
        lines: DataFrame,
        start_pattern: str,
        join_ids: Callable[[DataFrame, JoinType], DataFrame],
        n_ranges: int | None,
    ) -> DataFrame:
        """Join candidates to the id table, collect matches per line and split the body on them."""
        width = self._longest + 1
        if self._table.is_small:
            lines_and_matches = join_ids(
                _explode_candidates(
                    partition_by_line_range(lines, n_ranges), start_pattern, width
                ),
                "left",
            )
        else:
            valid_lines = parsing.filter_good_lines(lines, FRAMED).select(
                *_LINE_KEY, "raw_line"
            )
            candidates = _explode_candidates(lines, start_pattern, width).filter(
                "start > 0"
            )
            matched_ids = join_ids(candidates.drop("raw_line"), "inner")
            lines_and_matches = partition_by_line_range(
                valid_lines.unionByName(matched_ids, allowMissingColumns=True), n_ranges
            )

        match_struct = F.expr("""if(raw_line IS NULL, struct(
            start, -length(device_id) AS rank, start + length(device_id) AS stop,
            device_id, replacement), NULL)""")
        sorted_matches = F.sort_array(
            F.collect_list(match_struct).over(Window.partitionBy(*_LINE_KEY))
        )
        return (
            lines_and_matches.filter("raw_line IS NOT NULL OR replacement IS NOT NULL")
            .withColumn("found", sorted_matches)
            .filter("raw_line IS NOT NULL")
            .select(
                *_LINE_KEY,
                F.left("raw_line", F.lit(frames.HEADER_TIME_LENGTH)).alias("time"),
                project_once(
                    {"body": _line_body(), "found": F.expr(_DROP_OVERLAPS_SQL)}
                ),
            )
            .selectExpr(
                "* EXCEPT (body, found)",
                "found.device_id AS old_ids",
                f"{_GAPS_SQL} AS gaps",
                "found.replacement AS replacements",
            )
        )


def _explode_candidates(lines: DataFrame, start_pattern: str, width: int) -> DataFrame:
    """Explode each valid line into one row with its `raw_line` plus one row per body candidate.

    `start_pattern` matches a candidate's first character. Each candidate row has its 1-based
    `start` and a `window` of `width` characters from that position.
    """
    # `split` would be simpler, but it recompiles its pattern for every row.
    starts = F.aggregate(
        F.regexp_extract_all(_line_body(), F.lit(rf"(?s)\G.*?{start_pattern}"), 0),
        F.array(F.lit(0)),
        lambda acc, segment: F.array_append(
            acc, F.element_at(acc, -1) + F.length(segment)
        ),
    )
    window_sql = f"substr(raw_line, {frames.HEADER_TIME_LENGTH} + start, {width})"
    return (
        parsing.filter_good_lines(lines, FRAMED)
        .select(*_LINE_KEY, "raw_line", starts.alias("starts"))
        .withColumn("start", F.explode_outer("starts"))
        .selectExpr(
            *_LINE_KEY,
            "start",
            f"if(start = 0, NULL, {window_sql}) AS window",
            "if(start = 0, raw_line, NULL) AS raw_line",
        )
    )


def filled(
    new_ids: Column, format_id: Callable[[Column], Column] = lambda text: text
) -> Column:
    """Rebuild a split line body by interleaving `gaps` and `new_ids`, replacing all ids at once."""
    segments = F.zip_with(
        "gaps", new_ids, lambda gap, new_id: F.concat_ws("", gap, format_id(new_id))
    )
    return F.array_join(segments, "")


def _line_body() -> Column:
    return F.substr("raw_line", F.lit(frames.HEADER_TIME_LENGTH + 1))


def _character_class(characters: Sequence[str]) -> str:
    return (
        "["
        + "".join(rf"\x{{{ord(character):x}}}" for character in sorted(characters))
        + "]"
    )


def _prefix_trie_regex(prefixes: Sequence[str]) -> str:
    """Build a trie-structured regex that matches any of `prefixes`, which must be sorted."""
    if not all(prefixes):
        return ""
    branches = (
        (
            r"\P{ASCII}"
            if first_char == _OTHER_CHAR_PLACEHOLDER
            else _character_class(first_char)
        )
        + _prefix_trie_regex([prefix[1:] for prefix in group])
        for first_char, group in groupby(prefixes, itemgetter(0))
    )
    return f"(?:{'|'.join(branches)})"
