"""Decoder for stored FIX 4.4 traffic, built on Spark's string and regex functions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.frames import derive, evaluate_once, project
from tickframe.functions.codes import translate
from tickframe.functions.numbers import parse_integer, parse_number
from tickframe.functions.times import parse_fix_time
from tickframe.sources.fix_groups import COMMON_GROUPS, SOH, GroupDictionary

INBOUND, OUTBOUND = 0, 1
ARRIVAL_ORDER = ("seq", "msg_no")

# FIX 4.4 values of MsgType (35), MDEntryType (269), MDUpdateAction (279) and the aggressor tag (1057).
_MARKET_DATA_KINDS = {"W": "snapshot", "X": "refresh"}
_ENTRY_TYPES = {"0": "bid", "1": "offer", "2": "trade", "3": "index_value"}
_UPDATE_ACTIONS = {"0": "new", "1": "change", "2": "delete"}
_AGGRESSORS = {"1": "buy", "2": "sell"}

_REST_OF_FIELD_PATTERN = r"[^\x01]*+\x01"
_MESSAGE_PATTERN = (
    rf"\G(?:(?!10=){_REST_OF_FIELD_PATTERN})*+10={_REST_OF_FIELD_PATTERN}"
)


def split_records(log_df: DataFrame) -> DataFrame:
    """Split each socket read or write into complete messages (``texts``) and the remaining text (``tail``)."""
    records_df = evaluate_once(
        log_df, "texts", f"regexp_extract_all(msg, r'{_MESSAGE_PATTERN}', 0)"
    )
    return derive(
        records_df, tail="nullif(substr(msg, length(array_join(texts, '')) + 1), '')"
    )


def parse_messages(log_df: DataFrame) -> DataFrame:
    """Return one row per message, with its raw ``text`` and the normalized ``body`` used by ``tag``."""
    return (
        explode_messages_outer(split_records(log_df))
        .where("text IS NOT NULL")
        .drop("tail")
    )


def explode_messages_outer(records_df: DataFrame) -> DataFrame:
    """Explode records like ``parse_messages``, but keep a row with null ``text`` for records with no messages."""
    exploded_df = records_df.selectExpr("*", "posexplode_outer(texts) AS (place, text)")
    numbered_df = project(
        exploded_df,
        "seq",
        "place + 1 AS msg_no",
        "session_id",
        "direction",
        "text",
        "tail",
    )
    # Normalize the body so that every field follows a delimiter and contains an equals sign.
    prefixed_text = f"concat('{SOH}', text)"
    bare_field_pattern = r"r'\x01[^=\x01]*+(?=\x01)'"
    body_expr = f"IF({prefixed_text} RLIKE {bare_field_pattern}, regexp_replace({prefixed_text}, {bare_field_pattern}, '$0='), {prefixed_text})"
    return evaluate_once(numbered_df, "body", body_expr)


def tag(number: int, body: str = "body") -> str:
    """Build a SQL expression for the last value of a tag, or null if the tag is absent."""
    prefix = f"'{SOH}{number}='"
    return f"IF(contains({body}, {prefix}), substring_index(substring_index({body}, {prefix}, -1), '{SOH}', 1), NULL)"


def integer_tag(number: int) -> str:
    """Build a SQL expression for the last value of a tag, parsed as an integer."""
    return parse_integer(tag(number))


HEADER_EXPRS = {
    "msg_type": tag(35),
    "sender": tag(49),
    "target": tag(56),
    "msg_seq_num": integer_tag(34),
    "sending_time": parse_fix_time(tag(52)),
    "poss_dup": f"{tag(43)} <=> 'Y'",
}


def with_header(messages_df: DataFrame) -> DataFrame:
    """Add the typed header columns. Spark prunes any that are unused."""
    return derive(messages_df, **HEADER_EXPRS)


def build_message_table(messages_df: DataFrame) -> DataFrame:
    """Return each message's header columns and all its fields, in order, as ``tags`` and ``field_values``."""
    return project(
        messages_df,
        *ARRIVAL_ORDER,
        "session_id",
        "direction",
        **HEADER_EXPRS,
        tags=r"regexp_extract_all(body, r'\x01([^=\x01]*+)=', 1)",
        field_values=r"regexp_extract_all(body, r'=([^\x01]*+)', 1)",
    )


def parse_group_entries(
    messages_df: DataFrame, groups: GroupDictionary = COMMON_GROUPS
) -> DataFrame:
    """Return one row per repeating group entry, with its parent entry number.

    Venues send incorrect counts, so entry boundaries are inferred from the fields: a group ends at the first
    non-member tag, and a repeated member tag starts the next entry.
    """
    count_tags = "|".join(map(str, groups))
    # Replace each count with its field's position so that a nested group can be matched to its parent.
    indexed_field_expr = f"IF(field RLIKE '^({count_tags})=', concat(substring_index(field, '=', 1), '=', place), field)"
    indexed_df = evaluate_once(
        messages_df.where(rf"body RLIKE r'\x01({count_tags})='"),
        "marked",
        f"array_join(transform(split(body, '{SOH}'), (field, place) -> {indexed_field_expr}), '{SOH}')",
    )
    map_args = ", ".join(
        f"{count_tag}, {_extract_entries_with_parents('marked', count_tag, groups)}"
        for count_tag in groups
    )
    groups_df = indexed_df.selectExpr(
        *ARRIVAL_ORDER, f"explode(map({map_args})) AS (group_tag, entries)"
    )
    return project(
        groups_df.selectExpr("*", "posexplode(entries) AS (place, entry)"),
        *ARRIVAL_ORDER,
        "group_tag",
        entry_no="place + 1",
        parent_entry_no="entry.parent",
        fields=f"replace(trim(TRAILING '{SOH}' FROM entry.fields), '{SOH}', '|')",
    )


def parse_market_data(messages_df: DataFrame) -> DataFrame:
    """Parse inbound snapshots and refreshes into a typed ``entries`` array, dropping messages with no entries."""
    inbound_df = derive(
        messages_df.where(f"direction = {INBOUND}"),
        kind=translate(tag(35), _MARKET_DATA_KINDS),
    )
    entry_type = translate(tag(269, "entry"), _ENTRY_TYPES)
    entry_expr = f"""named_struct(
        'entry_type', {entry_type},
        'update_action', {translate(tag(279, "entry"), _UPDATE_ACTIONS)},
        'price', {parse_number(tag(270, "entry"))},
        'size', {parse_number(tag(271, "entry"))},
        'time', {parse_fix_time(tag(272, "entry"))},
        'aggressor', IF({entry_type} = 'trade', {translate(tag(1057, "entry"), _AGGRESSORS)}, NULL))"""
    entry_bodies = f"transform({_extract_entries('body', 268, COMMON_GROUPS)}, fields -> concat('{SOH}', fields))"
    parsed_df = evaluate_once(
        inbound_df.where("kind IS NOT NULL"),
        "entries",
        f"transform({entry_bodies}, entry -> {entry_expr})",
    )
    return project(
        parsed_df.where("size(entries) > 0"),
        *ARRIVAL_ORDER,
        "session_id",
        "kind",
        "entries",
        symbol=tag(55),
    )


def extract_book_updates(market_data_df: DataFrame) -> DataFrame:
    """Extract ``bids``, ``asks`` and the trade count (``matches``) from market data messages that have a symbol."""

    def build_levels_expr(entry_type: str) -> str:
        valid_entries = f"filter(entries, e -> e.entry_type = '{entry_type}' AND e.price + e.size IS NOT NULL)"
        return f"transform({valid_entries}, e -> named_struct('price', round(e.price, 8), 'size', e.size))"

    return project(
        market_data_df.where("symbol IS NOT NULL"),
        *ARRIVAL_ORDER,
        "session_id",
        "symbol",
        "kind",
        bids=build_levels_expr("bid"),
        asks=build_levels_expr("offer"),
        matches="size(filter(entries, e -> e.entry_type = 'trade'))",
    )


def _get_member_tags(
    count_tag: int, groups: GroupDictionary
) -> tuple[list[int], list[int]]:
    """Return a group's direct field tags and the count tags of its nested groups."""
    return [m for m in groups[count_tag] if m not in groups], [
        m for m in groups[count_tag] if m in groups
    ]


def _group_pattern(count_tag: int, groups: GroupDictionary) -> str:
    """Build a regex that matches a group block: a count field and the consecutive member fields after it."""
    field_tags, nested_tags = _get_member_tags(count_tag, groups)
    member_patterns = [
        f"(?:{'|'.join(map(str, field_tags))})={_REST_OF_FIELD_PATTERN}",
        *(_group_pattern(nested_tag, groups) for nested_tag in nested_tags),
    ]
    return f"{count_tag}={_REST_OF_FIELD_PATTERN}(?:{'|'.join(member_patterns)})*+"


def _entry_pattern(count_tag: int, groups: GroupDictionary) -> str:
    """Build a regex that matches one entry within a group block.

    Each direct field tag sets an empty capture group when matched. The entry continues while the next
    field starts a nested group or has a tag whose capture group is still unset.
    """
    field_tags, nested_tags = _get_member_tags(count_tag, groups)
    nested_patterns = [_group_pattern(nested_tag, groups) for nested_tag in nested_tags]
    capturing_pattern = "|".join(
        [
            *(f"{member}=(){_REST_OF_FIELD_PATTERN}" for member in field_tags),
            *nested_patterns,
        ]
    )
    unseen_tag_patterns = [
        rf"{member}=(?!\{capture})" for capture, member in enumerate(field_tags, 1)
    ]
    continuation_pattern = "|".join(
        [*unseen_tag_patterns, *(f"{nested_tag}=" for nested_tag in nested_tags)]
    )
    last_member_pattern = "|".join(
        [
            *(f"{member}={_REST_OF_FIELD_PATTERN}" for member in field_tags),
            *nested_patterns,
        ]
    )
    return f"(?:(?:{capturing_pattern})(?={continuation_pattern}))*+(?:{last_member_pattern})"


def _extract_all(text: str, pattern: str) -> str:
    return rf"regexp_extract_all({text}, r'(?<=\x01){pattern}', 0)"


def _strip_nested_groups(entry: str, count_tag: int, groups: GroupDictionary) -> str:
    _, nested_tags = _get_member_tags(count_tag, groups)
    nested_pattern = "|".join(
        _group_pattern(nested_tag, groups) for nested_tag in nested_tags
    )
    return (
        rf"regexp_replace({entry}, r'(?<![^\x01])(?:{nested_pattern})', '')"
        if nested_tags
        else entry
    )


def _split_group_entries(block: str, count_tag: int, groups: GroupDictionary) -> str:
    """Build a SQL expression for the entries in a block that have a direct field, retaining their nested groups."""
    entries_expr = _extract_all(block, _entry_pattern(count_tag, groups))
    return f"filter({entries_expr}, found -> {_strip_nested_groups('found', count_tag, groups)} != '')"


def _extract_entries(body: str, count_tag: int, groups: GroupDictionary) -> str:
    """Build a SQL expression for all entries of a group in a message, in order."""
    blocks_expr = _extract_all(body, _group_pattern(count_tag, groups))
    return f"flatten(transform({blocks_expr}, whole -> {_split_group_entries('whole', count_tag, groups)}))"


def _extract_entries_with_parents(
    body: str, count_tag: int, groups: GroupDictionary
) -> str:
    """Build a SQL expression for all entries of a group, as structs of direct ``fields`` and ``parent`` entry number."""
    contains_block = (
        f"outside -> contains(concat('{SOH}', outside), concat('{SOH}', run))"
    )
    parent_candidates = [
        f"nullif(int(array_position(transform({_extract_entries(body, parent_tag, groups)}, {contains_block}), true)), 0)"
        for parent_tag in groups
        if count_tag in groups[parent_tag]
    ]
    parent_expr = f"coalesce({', '.join([*parent_candidates, 'int(NULL)'])})"
    entry_expr = f"named_struct('parent', {parent_expr}, 'fields', {_strip_nested_groups('entry', count_tag, groups)})"
    blocks_expr = _extract_all(body, _group_pattern(count_tag, groups))
    return f"flatten(transform({blocks_expr}, run -> transform({_split_group_entries('run', count_tag, groups)}, entry -> {entry_expr})))"
