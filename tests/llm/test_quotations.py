"""Reply order and texts without quotes, on messages made up for the test."""

import random

from kicksnap.llm.quotations import levels, link_quotations

SCHEMA = "message_id long, sent long, role string, text string, parent_id string, turn string"
FIRST = "Could someone explain how the night train\nfrom the coast is scheduled?\n\nI have asked at the desk already."
SECOND = "It leaves at nine and stops in every second town."
THIRD = "Thank you, that is just what I wanted to know."


def quote(text, level=1):
    return "\n".join("> " * level + line for line in text.split("\n"))


def test_levels():
    text = f"Yes.\n\nOn Monday, A wrote:\n{quote('one')}\n> B wrote:\n{quote('two', 2)}\n>>two more\n\nend"
    assert levels(text) == [(0, "Yes."), (1, "one"), (2, "two\ntwo more"), (0, "end")]
    assert levels("") == levels("\n> \n>>") == []


def test_replies_are_ordered(spark):
    rows = [
        (1, 10, "user", FIRST),
        (2, 20, "assistant", f"{SECOND}\n\nOn Monday, A wrote:\n{quote(FIRST.replace(chr(10) + 'from', ' FROM'))}"),
        (3, 30, "user", f"{quote(SECOND)}\n{quote(FIRST, 2)}\n\n{THIRD}"),
        (4, 25, "user", f"A second answer to the same question, also right.\n{quote('I have asked at the desk already.')}"),
        (5, 40, "user", "This one quotes nothing, yet it is an answer."),
        (6, 50, "user", f"So it is.\n{quote('This one quotes nothing, yet it is an answer.')}\n{quote(THIRD, 2)}"),
        (7, 60, "user", FIRST), (8, 1, "user", f"Too early to quote that.\n{quote(THIRD)}"),
        (9, None, None, None), (9, None, None, None), (None, 5, "user", ""), (10, 70, "user", "x" * 300_000 + f"\n{quote(FIRST)}"),
    ]
    got = link_quotations(spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)).collect()
    place = {r.message_id: (r.parent_id, r.conversation_id, r.turn) for r in got}
    assert len(got) == len(rows)
    assert place == {1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (1, 1, 1), 5: (3, 1, 3), 6: (5, 1, 4), 7: (None, 7, 0), 8: (None, 8, 0),
                     9: (None, 9, 0), None: (None, None, 0), 10: (1, 1, 1)}
    text = {r.message_id: r.text for r in got}
    assert (text[2], text[3], text[9], text[None]) == (SECOND, THIRD, None, "")


def test_long_chain_and_empty_table(spark):
    said = [f"This is what was said in turn number {i} of many." for i in range(40)]
    rows = [(i, i, "user", t if not i else f"{t}\n{quote(said[i - 1])}", None, None) for i, t in enumerate(said)]
    messages = spark.createDataFrame(rows, SCHEMA)
    got = link_quotations(messages).collect()
    assert {(r.message_id, r.conversation_id, r.turn) for r in got} == {(i, 0, i) for i in range(40)}
    assert link_quotations(messages.limit(0)).count() == 0


def test_repeated_passage_does_not_hide_the_writer(spark):
    notice = "This message is confidential and meant only for the people it is addressed to."
    rows = [(i, i, "user", f"Note {i} is short.\n\n{notice}", None, None) for i in range(100)]
    rows += [(200 + i, 200 + i, "user", f"I agree with that.\n{quote(f'Note {i} is short.')}\n>\n{quote(notice)}", None, None) for i in range(100)]
    got = {r.message_id: r.parent_id for r in link_quotations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: None for i in range(100)} | {200 + i: i for i in range(100)}


def test_short_messages_are_told_by_what_they_quote(spark):
    rows = []
    for i in range(100):
        question = f"Is train number {i} on time this morning?"
        rows += [(3 * i, 3 * i, "user", question, None, None), (3 * i + 1, 3 * i + 1, "assistant", f"はい。\n{quote(question)}", None, None),
                 (3 * i + 2, 3 * i + 2, "user", f"Good to know, number {i}.\n{quote('はい。')}\n{quote(question, 2)}", None, None)]
    got = {r.message_id: r.parent_id for r in link_quotations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i - 1 if i % 3 else None for i in range(300)}


def test_the_main_writer_is_found_behind_rarer_passages(spark):
    """A reply quotes one long paragraph of message 1, which message 2 forwarded, and three short ones of message 3."""
    long, short = "This long paragraph says all that there is to say about the matter at hand. " * 3, ["Yes, do.", "On Monday.", "At ten."]
    rows = [(1, 10, "user", long), (2, 20, "user", f"{long}\n\nForwarded to you."), (3, 30, "user", "\n\n".join(short)),
            (4, 40, "user", "I agree.\n\n" + "\n>\n".join(map(quote, [long, *short])))]
    got = link_quotations(spark.createDataFrame(rows, "message_id long, sent long, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: None, 3: None, 4: 1}


def test_equals_weighing_every_message(spark):
    """Messages of a few frequent and many rare paragraphs, each quotation held against all earlier messages."""
    rng = random.Random(3)
    frequent = [f"frequent {'x' * n}" for n in (4, 30, 60)]
    rows, said = [], {}
    for i in range(160):
        own = [p for p in frequent if rng.random() < 0.5] + [f"own paragraph {i} {'y' * rng.randrange(40)}"] * (rng.random() < 0.7)
        own = own or [frequent[0]]
        quoted = []
        if i and rng.random() < 0.7:
            quoted = [p for j in rng.sample(range(i), min(i, rng.choice([1, 1, 2]))) for p in said[j]]
            quoted = [p for p in dict.fromkeys(quoted) if rng.random() < 0.8]
        said[i] = own
        rows.append((i, i, "user", "\n\n".join(own) + "\n\n" + "\n>\n".join(map(quote, quoted)), quoted))
    got = {r.message_id: r.parent_id for r in link_quotations(spark.createDataFrame([r[:4] for r in rows], "message_id long, sent long, role string, text string")).collect()}
    for i, _, _, _, quoted in rows:
        weight = {j: sum(len(p) for p in quoted if p in said[j]) for j in range(i)}
        most = max(weight.values(), default=0)
        assert (got[i] is None) if not most else weight[got[i]] == most
