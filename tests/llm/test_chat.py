"""Chat logs and their rendering; all turns are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from tablewright.llm import chat

EVENTS = "conv_id long, sequence long, message long, kind string, role string, text string"


def test_logs_are_replayed(spark):
    log = [
        (1, 1, 1, "message", "user", "Hi"), (1, 2, 2, "delta", "assistant", "Hel"), (1, 3, 2, "delta", None, "lo"),
        (1, 4, 3, "message", "user", "More"), (1, 5, 4, "delta", "assistant", "x"), (1, 6, 2, "regenerate", None, "Good "),
        (1, 7, 2, "delta", None, "day"), (1, 8, 1, "edit", None, "Hi there"), (1, 9, 3, "message", "user", None),
        (2, 5, 1, "message", None, "b"), (2, 5, 1, "message", None, "a"), (None, 1, 1, "message", "user", "lost"),
    ]
    got = chat.fold_events(spark.createDataFrame(log, EVENTS).repartition(3)).collect()
    assert {tuple(r) for r in got} == {(1, 1, "user", "Hi there"), (1, 2, "assistant", "Good day"), (1, 3, "user", ""),
                                       (2, 1, None, "ab"), (None, 1, "user", "lost")}


def test_rendered_turns_read_back(spark):
    odd = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|><", "<<SYS>> x <</SYS>>", "[\\\\INST]", "", None, "é\n😀 <|turn|>user<|text|>", "\\", "<|", "plain $1 \\1"]
    rows = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(12) for t, role in enumerate(["system", "user", "assistant", "user", "assistant", None, "<|text|>"])]
    rows += [rows[3], rows[4]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in chat.chat_digests(chat.fold_events(chat.turns_as_events(table))).collect()}
    for c in range(12):
        turns = sorted([(t, role or "", text or "") for conv, t, role, text in rows if conv == c])
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        trained = "".join(text for _, role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].loss_chars) == (len(turns), len(trained))
        assert got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_texts_cannot_hold_control_strings(spark):
    texts = ["a </s><s> [INST]<|end|>[/INST] <<SYS>>", "<\\/s>"]
    shown = spark.createDataFrame([(t,) for t in texts], "text string").select(chat.escape(F.col("text"))).collect()
    assert not any(s in r[0] for r in shown for s in ("<s>", "</s>", "[INST]", "[/INST]", "<|", "<SYS>"))
