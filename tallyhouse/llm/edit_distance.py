"""Bounded string edit distance using only built-in column functions. Strings are compared by code point."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import bind_once

# The largest threshold whose bit vectors (one each for 0 to 4 edits) fit in a single 64-bit word.
MAX_EDITS = 4

_BINARY_SEARCH_STEPS = [1 << power for power in reversed(range(31))]
# Minimum segment length, and the number of characters that must match at a split point. Neither affects results.
_PIECE_CHARS, _MARK_CHARS = 40, 8
# Up to this many bytes, the character-count and piecewise bounds cost more than they save.
_BOUNDS_ABOVE = 8000
# Bytes per UTF-32 character, and the number of characters compared linearly before switching to binary search.
_WIDE, _SHORT_MATCH = 4, 6


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the strings differ by at most ``max_edits`` insertions, deletions and substitutions.

    Only a band of ``2 * max_edits + 1`` diagonals of the distance matrix is needed. Each edit count has a bit vector
    of reachable diagonals, and all vectors are packed into one word, so each character of ``right`` advances the
    whole band with a few shifts. The common prefix and suffix are skipped.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"edits must be between 0 and {MAX_EDITS}")
    stride = 2 * max_edits + 2
    main_diagonal = sum(
        1 << (num_edits * stride + max_edits) for num_edits in range(max_edits + 1)
    )
    length_diff = F.length(left) - F.length(right)

    def apply_deletions(state: Column) -> Column:
        return _bitwise_or_all(
            *(
                F.shiftleft(state, deletions * (stride + 1))
                for deletions in range(max_edits + 1)
            )
        )

    def reaches_final_cell(pair: Column) -> Column:
        def advance(state: Column, position: Column) -> Column:
            match_masks = [
                F.when(
                    F.get(pair[0], position + shift) == pair[1][position],
                    _bigint_literal(main_diagonal << max_edits + shift >> max_edits),
                )
                for shift in range(-max_edits, max_edits + 1)
            ]
            reachable = apply_deletions(state)
            matches = _bitwise_or_all(*(mask.otherwise(0) for mask in match_masks))
            substitutions = F.shiftleft(reachable, stride)
            insertions = F.shiftleft(reachable, stride - 1)
            next_state = _bitwise_or_all(
                reachable.bitwiseAND(matches), substitutions, insertions
            )
            return F.when(state == 0, state).otherwise(
                next_state.bitwiseAND((1 << (max_edits + 1) * stride) - 1)
            )

        positions = F.sequence(F.lit(0), F.size(pair[1]) - 1)
        final_state = F.aggregate(
            positions, _bigint_literal(1 << max_edits), advance, apply_deletions
        )
        return (
            F.call_function(
                "shiftright", final_state, length_diff + max_edits
            ).bitwiseAND(main_diagonal >> max_edits)
            != 0
        )

    characters = F.transform(
        _strip_common_affixes(left, right), lambda part: F.split(part, "")
    )
    return (F.abs(length_diff) <= max_edits) & bind_once(characters, reaches_final_cell)


def within_variable_edit_distance(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Like ``within_edit_distance``, but with a per-row threshold of any size.

    The band may not fit in one word, so its diagonals are extended one edit at a time. This is quadratic in the
    threshold, so it only runs on pairs that the lower and upper bounds leave undecided.
    """
    is_long = F.octet_length(left) > _BOUNDS_ABOVE
    return (
        F.when(~_passes_prefix_filter(left, right, max_edits), False)
        .when(is_long & ~_passes_char_count_filter(left, right, max_edits), False)
        .when(is_long & _piecewise_within_distance(left, right, max_edits), True)
        .otherwise(_ukkonen_within_distance(left, right, max_edits))
    )


def _ukkonen_within_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check the edit distance using Ukkonen (1985). The string lengths must differ by at most ``max_edits``.

    The frontier holds the furthest 1-based byte position in ``left`` reached on each diagonal with the edits used.
    It omits diagonals that cannot reach the final cell with the remaining edits, and is null once that cell is reached.
    """

    def search(left_bytes: Column, right_bytes: Column, limit: Column) -> Column:
        num_bytes = F.length(left_bytes)
        length_diff = F.shiftright(F.length(right_bytes) - num_bytes, 2)

        def min_diagonal(num_edits: Column) -> Column:
            return F.greatest(-num_edits, length_diff - limit + num_edits)

        def is_complete(frontier: Column, num_edits: Column) -> Column:
            return F.coalesce(
                F.get(frontier, length_diff - min_diagonal(num_edits)) > num_bytes,
                frontier.isNull(),
            )

        def advance(frontier: Column, num_edits: Column, steps: Column) -> Column:
            def apply_edit(index: Column) -> Column:
                replaced_or_deleted = (
                    F.greatest(F.get(frontier, index), F.get(frontier, index + 1))
                    + _WIDE
                )
                return F.greatest(F.get(frontier, index - 1), replaced_or_deleted)

            def extend_match(start: Column, shift: Column) -> Column:
                def matches_at(pos: Column, width: Column | int) -> Column:
                    return F.substring(left_bytes, pos, width) == F.substring(
                        right_bytes, pos + shift, width
                    )

                end = F.aggregate(
                    steps,
                    start,
                    lambda pos, step: F.when(
                        matches_at(pos, step), pos + step
                    ).otherwise(pos),
                )
                end = F.least(end, num_bytes + 1)
                for matched_bytes in reversed(range(0, _SHORT_MATCH * _WIDE, _WIDE)):
                    stop = start + matched_bytes if matched_bytes else start
                    end = F.call_function(
                        "if", matches_at(start, matched_bytes + _WIDE), end, stop
                    )
                return end

            low = min_diagonal(num_edits)
            high = F.least(num_edits, length_diff + limit - num_edits)
            prev_low = min_diagonal(num_edits - 1)
            starts = F.transform(
                F.sequence(low - prev_low, high - prev_low), apply_edit
            )
            shifts = F.sequence(low * _WIDE, high * _WIDE, F.lit(_WIDE))
            return F.when(
                ~is_complete(frontier, num_edits - 1),
                F.zip_with(starts, shifts, extend_match),
            )

        def reaches_final_cell(steps: Column) -> Column:
            return F.aggregate(
                F.sequence(F.lit(0), limit),
                F.array(F.lit(1 - _WIDE)),
                lambda frontier, num_edits: advance(frontier, num_edits, steps),
                lambda frontier: is_complete(frontier, limit),
            )

        return bind_once(
            F.filter(
                F.lit(_BINARY_SEARCH_STEPS), lambda step: step.between(_WIDE, num_bytes)
            ),
            reaches_final_cell,
        )

    # UTF-32 is fixed-width, so a substring can be located without scanning the string.
    left, right = F.encode(left, "UTF-32"), F.encode(right, "UTF-32")
    return bind_once(
        left,
        lambda left_bytes: bind_once(
            right,
            lambda right_bytes: bind_once(
                max_edits, lambda limit: search(left_bytes, right_bytes, limit)
            ),
        ),
    )


def _bounded_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return the edit distance, or -1 if it exceeds ``max_edits``."""
    return F.call_function("levenshtein", left, right, max_edits)


def _passes_prefix_filter(left: Column, right: Column, max_edits: Column) -> Column:
    """Prefilter with no false negatives: removing equal-length suffixes never increases the edit distance."""

    def check_prefixes(length_diff: Column) -> Column:
        prefix_length = 2 * max_edits + _MARK_CHARS
        zero = F.lit(0)
        prefixes = F.left(left, prefix_length + F.greatest(length_diff, zero)), F.left(
            right, prefix_length - F.least(length_diff, zero)
        )
        return _bounded_edit_distance(*prefixes, max_edits) >= 0

    return bind_once(F.length(left) - F.length(right), check_prefixes)


def _passes_char_count_filter(left: Column, right: Column, max_edits: Column) -> Column:
    """Prefilter with no false negatives: each surplus occurrence of a character in one string requires an edit."""

    def check_char_counts(length_diff: Column) -> Column:
        def add_surplus(surplus: Column, character: Column) -> Column:
            left_remaining, right_remaining = (
                F.length(F.replace(text, character)) for text in (left, right)
            )
            return surplus + F.greatest(
                length_diff - left_remaining + right_remaining, F.lit(0)
            )

        return (
            F.aggregate(
                F.array_distinct(F.split(left, "")),
                F.greatest(-length_diff, F.lit(0)),
                add_surplus,
            )
            <= max_edits
        )

    return bind_once(F.length(left) - F.length(right), check_char_counts)


def _piecewise_within_distance(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Upper-bound check with no false positives: split both strings into segments and sum their edit distances.

    ``left`` is split at fixed intervals, and ``right`` where the following characters (the anchor) match.
    A split point is skipped if its anchor is not found.
    """

    def make_state(
        left_pos: Column, right_pos: Column, remaining_edits: Column
    ) -> Column:
        return F.struct(
            left_pos.alias("left_at"),
            right_pos.alias("right_at"),
            remaining_edits.alias("spare"),
        )

    def check_segments(segment_length: Column) -> Column:
        def advance(state: Column, left_split: Column) -> Column:
            def subtract_distance(pair: Column) -> Column:
                cost = F.when(pair[0] == pair[1], 0).otherwise(
                    _bounded_edit_distance(pair[0], pair[1], state.spare)
                )
                return bind_once(
                    cost,
                    lambda cost: F.when(cost >= 0, state.spare - cost).otherwise(-1),
                )

            def find_anchor(pair: Column) -> Column:
                is_aligned = F.substring(pair[0], max_shift + 1, _MARK_CHARS) == pair[1]
                return F.when(is_aligned, max_shift + 1).otherwise(
                    F.instr(pair[0], pair[1])
                )

            def consume_segment(anchor_pos: Column) -> Column:
                right_split = search_start + anchor_pos - 1
                left_segment = F.substring(
                    left, state.left_at + 1, left_split - state.left_at
                )
                right_segment = F.substring(
                    right, state.right_at + 1, right_split - state.right_at
                )
                remaining_edits = bind_once(
                    F.array(left_segment, right_segment), subtract_distance
                )
                return F.when(
                    anchor_pos > 0, make_state(left_split, right_split, remaining_edits)
                ).otherwise(state)

            max_shift = F.least(state.spare, left_split - state.left_at)
            search_start = state.right_at + (left_split - state.left_at - max_shift)
            search_window = F.substring(
                right, search_start + 1, 2 * max_shift + _MARK_CHARS
            )
            anchor_pos = bind_once(
                F.array(search_window, F.substring(left, left_split + 1, _MARK_CHARS)),
                find_anchor,
            )
            return F.when(
                state.spare >= 0, bind_once(anchor_pos, consume_segment)
            ).otherwise(state)

        def check_suffixes(state: Column) -> Column:
            suffixes = F.substr(left, state.left_at + 1), F.substr(
                right, state.right_at + 1
            )
            return (state.spare >= 0) & (
                _bounded_edit_distance(*suffixes, state.spare) >= 0
            )

        split_points = F.sequence(
            segment_length,
            F.greatest(segment_length, F.length(left) - _MARK_CHARS),
            segment_length,
        )
        return F.aggregate(
            split_points,
            make_state(F.lit(0), F.lit(0), max_edits),
            advance,
            check_suffixes,
        )

    return bind_once(
        F.greatest(F.lit(_PIECE_CHARS), (2 * F.sqrt(F.length(left))).cast("int")),
        check_segments,
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Strip the common prefix and suffix from both strings, prepending a sentinel so that neither is empty."""

    def find_longest_match(
        max_length: Column, matches: Callable[[Column], Column]
    ) -> Column:
        def extend(length: Column, step: Column, limit: Column) -> Column:
            return F.when(
                (step <= limit - length) & matches(length + step), length + step
            ).otherwise(length)

        return bind_once(
            max_length,
            lambda limit: F.aggregate(
                F.lit(_BINARY_SEARCH_STEPS),
                F.lit(0),
                lambda acc, step: extend(acc, step, limit),
            ),
        )

    def strip_affixes(prefix_length: Column) -> Column:
        def extract_middle(suffix_length: Column) -> Column:
            parts = (
                F.substring(
                    text,
                    prefix_length + 1,
                    F.length(text) - prefix_length - suffix_length,
                )
                for text in (left, right)
            )
            return F.array(*(F.concat(F.lit("^"), part) for part in parts))

        return bind_once(
            find_longest_match(
                min_length - prefix_length,
                lambda n: F.endswith(left, F.right(right, n)),
            ),
            extract_middle,
        )

    min_length = F.least(F.length(left), F.length(right))
    return bind_once(
        find_longest_match(min_length, lambda n: F.startswith(left, F.left(right, n))),
        strip_affixes,
    )


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit signature in which each bit is set if an odd number of character bigrams hash to it."""

    def compute_parity(characters: Column) -> Column:
        bigram_hashes = F.zip_with(
            characters,
            F.slice(characters, 2, F.size(characters)),
            lambda a, b: F.hash(a, b),
        )
        bit_mask = partial(F.call_function, "shiftleft", _bigint_literal(1))
        return F.aggregate(
            bigram_hashes,
            _bigint_literal(0),
            lambda acc, bigram_hash: acc.bitwiseXOR(bit_mask(bigram_hash)),
        )

    return bind_once(F.split(text, ""), compute_parity)


def passes_parity_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Cheap prefilter with no false negatives: an edit removes at most two bigrams and adds at most two.

    Pairs with a null parity signature always pass.
    """
    return F.coalesce(F.bit_count(left.bitwiseXOR(right)), F.lit(0)) <= 4 * max_edits


def _bitwise_or_all(*bits: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _bigint_literal(bits: int) -> Column:
    return F.lit(bits).cast("bigint")
