"""Tests for FIX journal queries and less common repeating groups."""

import json
from collections import Counter

import pytest

from tests.brute_force import fix
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up_tables import add_file
from tickframe.plans import fix_journal
from tickframe.sources.fix_groups import ALL_GROUPS, SOH

# Synthetic allocation of two orders to two accounts. The first account has a settlement party.
ALLOCATION_MESSAGE = (
    "8=FIX.4.4|35=J|73=2|11=a|38=5|11=b|"
    "78=9|79=north|85=1|165=1|781=1|782=bank|801=1|785=desk|80=3|79=south|58=x|10=000|"
)


@pytest.fixture
def journal(spark, tmp_path):
    return add_file(
        tmp_path,
        "fix_log",
        [
            {
                "seq": 1,
                "session_id": 1,
                "direction": 0,
                "msg": ALLOCATION_MESSAGE.replace("|", SOH),
            }
        ],
    )


def test_message_is_parsed_into_one_nested_record(spark, journal):
    def make_entry(fields, groups=None):
        return {"fields": fields, "groups": groups or {}}

    party = make_entry({"782": "bank"}, {"801": [{"fields": {"785": "desk"}}]})
    north_account = make_entry(
        {"79": "north", "80": "3"}, {"85": [make_entry({"165": "1"}, {"781": [party]})]}
    )
    groups = {
        "73": [make_entry({"11": "a", "38": "5"}), make_entry({"11": "b"})],
        "78": [north_account, make_entry({"79": "south"})],
    }
    tree = (
        fix_journal.fix_message_trees(spark, journal)
        .select("fields", "groups")
        .first()
        .asDict(recursive=True)
    )
    assert tree == make_entry(
        {"8": "FIX.4.4", "35": "J", "58": "x", "10": "000"}, groups
    )
    assert len(ALL_GROUPS) == 30


def test_message_trees_include_all_market_data_entries(spark, sample):
    actual_df = fix_journal.fix_message_trees(spark, sample.folder).selectExpr(
        "seq", "msg_no", "nvl(array_size(groups['268']), 0)"
    )
    entry_counts = Counter(
        row[:2] for row in fix.fix_group_entries(sample) if row[2] == 268
    )
    assert_same_rows(
        actual_df,
        [
            (*message.id, entry_counts[message.id])
            for message in fix.parse_messages(sample)
        ],
    )


def test_group_entries_use_custom_dictionary(spark, journal, tmp_path):
    (tmp_path / "groups.json").write_text(json.dumps({73: [11, 38]}))
    entries_df = fix_journal.fix_group_entries(
        spark, journal, f"{tmp_path}/groups.json"
    )
    assert_same_rows(
        entries_df.select("group_tag", "entry_no", "fields"),
        [(73, 1, "11=a|38=5"), (73, 2, "11=b")],
    )


def test_journal_query_sorts_by_sequence_or_arrival_order(spark, sample):
    expected = [
        (m.session_id, m.number, *m.id)
        for m in fix.parse_messages(sample)
        if m.direction == 1 and (m.number or 0) >= 3
    ]
    for order, key in (("sequence", None), ("arrival", lambda row: row[2:])):
        result_df = fix_journal.fix_journal_query(
            spark, sample.folder, direction=1, first=3, order=order
        )
        assert collect_rows(
            result_df.select("session_id", "msg_seq_num", "seq", "msg_no")
        ) == sorted(expected, key=key)
