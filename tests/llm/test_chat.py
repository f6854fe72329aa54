"""Chat formatting by round trip. All chat turns here are made up for the test."""

import hashlib
import random

from voltlane.llm import chat

TURNS = "conv_id long, turn long, role string, text string, segments int"


def test_turns_and_learned_text_read_back(table):
    rng = random.Random(2)
    bits = ["[INST]", "[/INST]", "<s>", "</s>", "[/ROLE]", "[TURN]", "\\", "[", "<", "[\\INST]", "<\\\\/s>", "x", "\n", "é🙂", "$1"]
    chats = {c: [(rng.choice(["user", "assistant", "system", "tool", "[/ROLE]", ""]), "".join(rng.choices(bits, k=rng.randrange(12))))
                 for _ in range(rng.randrange(1, 9))] for c in range(300)}
    chats[-7] = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")]
    rows = [(c, i, role, text, 0) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in chat.chat_digests(table(rows, TURNS)).collect()}
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_segments_and_order(table):
    rows = [(1, 1, "assistant", "yes", 0), (1, 0, "user", None, 0), (2, 0, "assistant", "first", 0), (3, 0, None, "who", 0), (None, None, "user", "x", 0)]
    got = {r.conv_id: r for r in chat.format_chats(table(rows, TURNS)).collect()}
    assert got[1].formatted == "[INST][/INST]<s>yes</s>"
    assert [s.text for s in got[1].segments if s.loss] == ["yes"]
    assert {c: r.in_order for c, r in got.items()} == {1: True, 2: False, 3: False, None: True}
    assert got[3].formatted == "[TURN][/ROLE]who[/TURN]"


def test_empty_table(table):
    assert chat.chat_digests(table([], TURNS)).collect() == []
