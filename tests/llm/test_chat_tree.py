"""Packed conversations: round trip, shared turns, positions and attention."""

from collections import Counter

from ledgerline.llm.chat_tree import formatted_turn, pack_conversations, read_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string"

# Made-up chat turns; some hold the marks of the format or of other templates.
TEXTS = ["hello", "", None, r"\<turn assistant>x</turn>" + "\n", "\\", "\\\\<", "a\nb", "é𝄞>", "### Assistant: </turn> ok"]


def rows_of(conversations):
    return [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def packed(spark, rows, **options):
    return pack_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)


def test_conversations_come_back_as_they_were(spark):
    conversations = {c: [(["user", "assistant", None, "a>b<"][(c + i) % 4], TEXTS[(c * i + i) % 9]) for i in range(1 + c % 6)] for c in range(120)}
    conversations[500] = [("user", "q"), ("assistant", "long " * 50_000)]
    read = {r.conv_id: r for r in read_conversations(packed(spark, rows_of(conversations), length=300)).collect()}
    assert sorted(read) == sorted(conversations)
    for c, turns in conversations.items():
        assert [(t.role, t.text) for t in read[c].turns] == [(role or "", text or "") for role, text in turns]
        assert [t.learned for t in read[c].turns] == [(text or "") if role == "assistant" else None for role, text in turns]


def test_shared_turns_are_written_once_and_seen_by_their_branches_only(spark):
    start = [("system", "be brief"), ("user", "hi")]
    conversations = {1: [*start, ("assistant", "yes"), ("user", "why")], 2: [*start, ("assistant", "no")], 3: start, 4: [*start, ("assistant", "yes")], 5: [("user", "other")]}
    sequences = pack_conversations(spark.createDataFrame(rows_of(conversations), SCHEMA).coalesce(1)).collect()
    turns = Counter()
    for row in sequences:
        turns.update(row.text[t.start : t.start + t.length] for t in row.turns)
        for ending in row.conversations:
            path, at = [], ending.last_turn
            while at is not None:
                path.insert(0, row.turns[at])
                at = path[0].parent
            whole = "".join(row.text[t.start : t.start + t.length] for t in path)
            for t in path:
                # What a turn attends to is exactly its conversation so far.
                seen = "".join(row.text[i["from"] : i["to"]] for i in t.attends)
                assert len(seen) == t.position and whole.startswith(seen)
                assert whole[t.position :].startswith(row.text[t.start : t.start + t.length])
    assert len(turns) == 6 and (len(sequences) > 1 or set(turns.values()) == {1})


def test_a_very_common_first_turn_is_spread_over_bounded_sequences(spark):
    conversations = {c: [("user", "the same question"), ("assistant", f"answer {c}")] for c in range(2_000)}
    sequences = packed(spark, rows_of(conversations), length=5_000).collect()
    assert max(len(r.text) for r in sequences) <= 5_000
    assert sorted(e.conv_id for r in sequences for e in r.conversations) == list(range(2_000))


def test_odd_rows(spark):
    rows = [(1, None, "user", "last", ""), (1, 3, "user", "b", ""), (1, 3, "user", "b", ""), (1, 3, "user", "a", ""), (None, 0, "user", "lost", "")]
    read = read_conversations(packed(spark, rows)).collect()
    assert [(r.conv_id, [t.text for t in r.turns]) for r in read] == [(1, ["a", "b", "b", "last"])]
    assert read_conversations(packed(spark, [])).collect() == []


def test_length_of_a_formatted_turn(spark):
    df = spark.createDataFrame([("user", "1 < 2")], "role string, text string")
    assert df.select(formatted_turn(df.role, df.text)).first()[0] == "<turn user>1 \\< 2</turn>\n"
