"""Chat logs and damaged conversations, all made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from transitlens.llm import chat_format, chat_repair

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string, part string"
TURNS = "conv_id long, turn int, role string, text string, fault string"


def _formatted(spark, events):
    parts = chat_format.format_conversations(spark.createDataFrame([(*e, "x") for e in events], EVENTS)).collect()
    turns, learnt = {}, {}
    for row in parts:
        turns.setdefault(row.conv_id, []).extend(chat_format.read_turns(row.formatted))
        learnt.setdefault(row.conv_id, []).extend(chat_format.unescape(row.formatted[s.start: s.end]) for s in row.loss)
    return parts, turns, learnt


def test_logs_are_folded_into_final_messages(spark):
    events = [
        (1, 1, 0, "delta", "user", "Hel"), (1, 2, 0, "delta", "user", "lo."), (1, 2, 0, "delta", "user", "lo."),  # sent twice
        (1, 3, 1, "delta", "assistant", "Wrong."), (1, 4, 2, "delta", "user", "No!"),
        (1, 5, 1, "regenerate", None, None), (1, 6, 1, "delta", "assistant", "Ri"), (1, 7, 1, "delta", None, "ght."),
        (1, 9, 0, "edit", "user", "Hi."), (2, 1, 0, "delta", "user", None), (2, 2, 0, "regenerate", "user", None),
        (None, None, None, None, None, None), (3, 1, 5, "delta", "tool", "a\nb"), (3, 1, 4, "delta", "assistant", ""),
    ]
    random.Random(1).shuffle(events)
    _, turns, learnt = _formatted(spark, events)
    assert turns == {1: [("user", "Hi."), ("assistant", "Right.")], None: [("", "")], 3: [("assistant", ""), ("tool", "a\nb")]}
    assert learnt == {1: ["Right."], None: [], 3: [""]}


def test_texts_with_marks_survive(spark):
    draw = random.Random(2)
    pieces = ["</s>", "[INST]", " ", "[\\/INST]", "\\", "[", "<", "s>", "[ROLE]", "[/TURN]", "<s>", "é", "\n", "[\\\\SYS]"]
    said = [(draw.choice(["user", "assistant", "system", "[/ROLE]"]), "".join(draw.choices(pieces, k=draw.randrange(9)))) for _ in range(300)]
    schema = "conv_id long, seq long, message long, kind string, role string, text string"
    events = spark.createDataFrame([(7, i, i, "delta", *turn) for i, turn in enumerate(said)], schema)
    parts = chat_format.format_conversations(events, 60).collect()
    assert [p.part for p in parts] == list(range(len(parts))) and len(parts) > 50
    assert [t for p in parts for t in chat_format.read_turns(p.formatted)] == said
    (digest,) = chat_format.formatted_digests(events, 60).collect()
    learnt = "".join(text for role, text in said if role == "assistant")
    assert digest == (
        7, 300, hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
        len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), sum(len(p.formatted) for p in parts),
    )


def _cheapest(turns):
    """Least cost and edits by trying all edits from the end backwards."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "a": (0, ""), "u": (5, "I"), "s": (10, "II")}
    for role, fault in reversed(list(zip(turns[::2], turns[1::2]))):
        now = {}
        for last, next_roles in follow.items():
            options = [(2 + best[last][0], "D" + best[last][1])]
            if fault not in "bd":
                stays = 5 * (fault == "t")
                if role in next_roles:
                    options.append((stays + best[role][0], "K" + best[role][1]))
                rest = best[next_roles[-1]]
                options.append((1 + stays + rest[0], "R" + rest[1]))
            now[last] = min(options)
        for _ in range(3):  # insertions before this turn
            now = {last: min(option, (5 + now[follow[last][-1]][0], "I" + now[follow[last][-1]][1])) for last, option in now.items()}
        best = now
    return best[""]


@pytest.mark.parametrize("most", [6, 80])
def test_cheapest_edits_match_all_edits(most):
    draw = random.Random(most)
    for _ in range(1500 if most < 10 else 150):
        turns = "".join(draw.choice("uuaas.") + draw.choice("----tbd") for _ in range(draw.randrange(most)))
        assert chat_repair.cheapest_edits(turns) == _cheapest(turns)[1], turns


def test_long_conversations_take_time_in_proportion():
    assert len(chat_repair.cheapest_edits("u-a-u-atu-u-a-" * 3000)) >= 21000


def test_damaged_conversations_are_repaired(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye"), (1, 5, "assistant", " \t"),
        (2, None, "user", "One."), (2, 7, "user", "Two."), (3, 2, None, None), (None, 1, "assistant", "Lost."), (5, 1, "user", "So?"),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], TURNS)
    known = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in chat_repair.repair_report(rows, known).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (2, 1, 1, 1, 1, 6, "KKDDD", digest("user:Hi.\nassistant:Hello.")),
        2: (0, 0, 0, 0, 1, 1, "KR", digest("user:One.\nassistant:Two.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        5: (0, 0, 0, 0, 0, 2, "D", digest("")),
        None: (0, 0, 0, 0, 0, 2, "D", digest("")),
    }
    edits = chat_repair.repair_conversations(rows.where("conv_id = 1")).collect()
    assert [(e.edit, e.fault, e.role) for e in edits] == [
        ("K", None, "user"), ("K", None, "assistant"), ("D", "duplicate", None), ("D", "truncated", None), ("D", "blank", None)
    ]


def test_empty_tables(spark):
    events, turns = spark.createDataFrame([], EVENTS), spark.createDataFrame([], TURNS)
    assert chat_format.formatted_digests(events).count() == 0
    assert chat_repair.repair_report(turns, turns).count() == 0
