"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

import textwrap

from fieldaudit.llm.quotations import link_conversations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    add_conflicting_columns,
)

MESSAGE_SCHEMA = "message_id long, sent_at long, role string, text string"


def run_link_conversations(spark, texts: list[str | None]) -> dict:
    messages_df = table(
        spark, [(i, i, "user", text) for i, text in enumerate(texts)], MESSAGE_SCHEMA
    )
    return {
        row.message_id: row
        for row in link_conversations(add_conflicting_columns(messages_df)).collect()
    }


def test_links_rewrapped_partial_and_nested_quotes_to_parents(spark):
    question = (
        "Does anyone know why the kiln cracks my bowls? It only happens in winter."
    )
    turns = run_link_conversations(
        spark,
        [
            question,
            "On Monday, Ana wrote:\r\n> Does anyone know why the\r\n>KILN cracks my bowls?\r\n\r\nDry them longer.",
            f"Thanks!\n\n> Dry them longer.\n> Ana a écrit :\n> > {question}",
            ">> It only happens in winter.\n> A message that was lost on the way.\nCold air, I think.\n  Or not > 0.",
            "> Nobody here has ever written this sentence.\nAs the manual wrote:\nno quote follows.",
            "> A sentence that is only written later on.",
            "A sentence that is only written later on.",
        ],
    )
    assert [turns[i][:2] + turns[i][3:6] + turns[i][7:] for i in range(7)] == [
        (0, 1, None, None, 0, question),
        (0, 2, 0, 1, 1, "Dry them longer."),
        (0, 4, 1, 1, 2, "Thanks!"),
        (0, 3, 0, 2, 1, "Cold air, I think.\n  Or not > 0."),
        (4, 1, None, None, 0, "As the manual wrote:\nno quote follows."),
        (5, 1, None, None, 0, ""),
        (6, 1, None, None, 0, "A sentence that is only written later on."),
    ]


def test_prefers_full_match_over_later_partial_match(spark):
    notice = "The kiln is closed on Monday. Please fetch your bowls before."
    texts = [
        notice,
        f"{notice} The glazes have arrived as well.",
        f" > {notice}\n> > Older talk.\nWill do.",
    ]
    turns = run_link_conversations(
        spark,
        [
            *texts,
            "> Please fetch your bowls before.\nWhich ones?",
            "> ?!\nNothing to trace.",
        ],
    )
    assert [turns[i].parent_id for i in range(5)] == [None, None, 0, 1, None]


def test_matches_inline_reply_by_full_or_partial_quote(spark):
    inline_reply = "> Which clay?\nStoneware from the valley\n> How hot?\nAbout twelve hundred degrees"
    full_quote = "> Stoneware from the valley\n>> How hot?\n> About twelve hundred degrees\nThanks."
    turns = run_link_conversations(
        spark, [inline_reply, full_quote, "> About twelve hundred degrees\nToo hot."]
    )
    assert [turns[i].parent_id for i in range(3)] == [None, 0, 0]


def test_reconstructs_long_thread_and_threads_with_identical_openers(spark):
    bodies = [" ".join(generate_words(i, 20)) for i in range(70)]
    thread = bodies[:1] + [
        f"{textwrap.indent(textwrap.fill(a, 30), '> ')}\n{b}"
        for a, b in zip(bodies, bodies[1:])
    ]
    same_opener_texts = [
        text
        for i in range(150)
        for text in ("Hello, can you help me?", f"> Hello, can you help me?\n{i}")
    ]
    turns = run_link_conversations(spark, thread + same_opener_texts)
    assert [
        (turns[i].conversation_id, turns[i].position, turns[i].text) for i in range(70)
    ] == [(0, i + 1, text) for i, text in enumerate(bodies)]
    assert all(turns[i].parent_id == i - 1 for i in range(71, 370, 2))


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [(i, 1, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "user", "hi"),
        (20, 1, "bot", "> hi\n> one"),
        (21, 1, "bot", "> one\nyes"),
    ] * 2
    rows += [(22, 5, "bot", f"{'>' * 5000} hi\n{'> ' * 3}\n")]
    turns = link_conversations(table(spark, rows, MESSAGE_SCHEMA)).collect()
    assert len(turns) == len(EDGE_CASE_TEXTS) + 4
    assert {
        row.message_id: (row.parent_id, row.quote_level) for row in turns if row.depth
    } == {
        21: (3, 1),
        22: (None, 5000),
    }
    assert run_link_conversations(spark, []) == {}
