"""FIX repeating group dictionary, and a decoder that uses it to parse messages into nested records."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickframe.locations import Location

SOH = "\x01"

# Maps each group's count tag to its member tags. A member that is itself a count tag is a nested group.
GroupDictionary = Mapping[int, Sequence[int]]

# The FIX 4.4 tag numbers of the groups that the desk's counterparties use.
ALL_GROUPS: GroupDictionary = {
    # Orders
    73: (11, 37, 38, 66, 198, 526, 799, 800),
    # Allocations, with their commissions, settlement terms and nested groups
    78: (
        *(79, 80, 81, 161, 208, 209, 360, 361, 366, 467, 573, 661),
        *(12, 13, 479, 497),
        *(119, 120, 153, 154, 155, 156, 169, 170, 171, 172, 736, 737, 741, 742, 780),
        *(85, 136, 539, 576),
    ),
    # Delivery instructions
    85: (165, 781, 787),
    # Executions
    124: (17, 29, 31, 32, 527, 669),
    # Fees
    136: (137, 138, 139, 891),
    # Instrument, leg and underlying stipulations
    232: (233, 234),
    683: (688, 689),
    887: (888, 889),
    # Market data entries
    268: (
        15,
        18,
        37,
        59,
        110,
        126,
        269,
        270,
        271,
        272,
        273,
        274,
        276,
        277,
        278,
        279,
        285,
        432,
        1057,
    ),
    # Parties and their sub-IDs: message level, three nesting levels, and settlement
    453: (447, 448, 452, 802),
    802: (523, 803),
    539: (524, 525, 538, 804),
    804: (545, 805),
    756: (757, 758, 759, 806),
    806: (760, 807),
    948: (949, 950, 951, 952),
    952: (953, 954),
    781: (782, 783, 784, 801),
    801: (785, 786),
    # Instrument, underlying and leg alternative IDs
    454: (455, 456),
    457: (458, 459),
    604: (605, 606),
    # Legs
    555: (
        *range(248, 255),
        257,
        556,
        *range(596, 605),
        *range(607, 625),
        739,
        740,
        764,
        942,
        955,
        956,
    ),
    # Clearing instructions
    576: (577,),
    # Positions and position amounts
    702: (703, 704, 705, 706),
    753: (707, 708),
    # Underlyings
    711: (
        *(
            *range(241, 248),
            256,
            *range(305, 314),
            *range(315, 319),
            *range(362, 366),
            435,
            436,
            457,
            462,
            463,
        ),
        *(542, *range(592, 596), 763, 810, 877, 878, 879, *range(882, 888), 941),
    ),
    # Regulatory timestamps
    768: (769, 770, 771),
    # Instrument events and attributes
    864: (865, 866, 867, 868),
    870: (871, 872),
}

# Groups used in routine trading: market data entries, parties, party sub-IDs and fees.
COMMON_GROUPS: GroupDictionary = {
    count_tag: ALL_GROUPS[count_tag] for count_tag in (268, 453, 802, 136)
}


def read_groups(spark: SparkSession, path: str) -> GroupDictionary:
    """Read a group dictionary from a JSON file such as ``{"73": [11, 37]}``."""
    raw_groups = json.loads(Location(spark, path).read_text())
    return {
        int(count_tag): [int(member) for member in members]
        for count_tag, members in raw_groups.items()
    }


def with_message_trees(
    messages_df: DataFrame, groups: GroupDictionary = ALL_GROUPS
) -> DataFrame:
    """Add ``fields`` and ``groups`` columns parsed from ``text``, nested up to the dictionary's maximum depth.

    Declared counts are ignored: a group ends at the first non-member tag, and a repeated member tag starts
    the next entry. Outside groups, the last value of a repeated tag is kept.
    """

    def get_depth(count_tag: int) -> int:
        return 1 + max(
            (get_depth(member) for member in groups[count_tag] if member in groups),
            default=0,
        )

    record_ddl = leaf_ddl = "fields MAP<STRING, STRING>"
    for _ in range(max(map(get_depth, groups), default=1)):
        record_ddl = f"{leaf_ddl}, groups MAP<STRING, ARRAY<STRUCT<{record_ddl}>>>"
    schema = StructType.fromDDL(record_ddl)
    arrow_type = to_arrow_type(schema)
    members_by_group = {
        str(count_tag): set(map(str, tags)) for count_tag, tags in groups.items()
    }

    def decode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_message_tree(text, members_by_group) for text in texts.to_pylist()],
            arrow_type,
        )

    return messages_df.withColumn("tree", arrow_udf(decode, schema)("text")).select(
        *messages_df.columns, "tree.*"
    )


def _parse_message_tree(text: str, members_by_group: Mapping[str, set[str]]) -> dict:
    message = {"fields": {}, "groups": {}}
    group_stack: list[tuple[set[str], list[dict]]] = []
    for tag, _, value in (field.partition("=") for field in text.split(SOH)[:-1]):
        while group_stack and tag not in group_stack[-1][0]:
            group_stack.pop()
        record = message
        if group_stack:
            entries = group_stack[-1][1]
            if not entries or tag in entries[-1]["fields"]:
                entries.append({"fields": {}, "groups": {}})
            record = entries[-1]
        if tag in members_by_group:
            group_stack.append(
                (members_by_group[tag], record["groups"].setdefault(tag, []))
            )
        else:
            record["fields"][tag] = value
    return message
