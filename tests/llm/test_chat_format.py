"""Event folding and reversible chat formatting. All chat turns here are made up."""

import hashlib

from officina.llm import chat_format

ODD = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "a<\\\\|b<", "|x<|", "", None, "é🙂\n<|\n", "<|" * 9]


def test_events_fold_into_final_messages(spark):
    events = [(1, 1, 0, "delta", "user", "Hel"), (1, 2, 0, "delta", None, "lo"),
              (1, 3, 1, "delta", "assistant", "wrong"), (1, 4, 1, "regenerate", None, None),
              (1, 5, 1, "delta", None, "ri"), (1, 7, 1, "delta", None, "ght"), (1, 6, 1, "delta", None, None),
              (1, 8, 0, "edit", None, "Bye"), (1, 9, 0, "delta", None, "!"), (2, 1, 0, "delta", None, None)]
    found = chat_format.fold_events(spark.createDataFrame(
        events, "conv_id long, seq long, message long, kind string, role string, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, "user", "Bye!"), (1, 1, "assistant", "right"), (2, 0, None, "")]


def test_formatting_reads_back_exactly(spark):
    rows = [(c, i, role, text) for c in (1, 2) for i, (role, text) in enumerate(
        (role, text) for text in ODD for role in ("user", "assistant", None, "to%ol\n<|im_end|>%0A"))]
    rows.append((None, 0, "assistant", "no conversation id"))
    messages = spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    formatted = chat_format.format_conversations(messages)
    for r in chat_format.read_back(formatted).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == own
        assert [t.loss_text for t in r.turns] == [text if role == "assistant" else "" for role, text in own]
        assert r.formatted.count(chat_format.START) == r.formatted.count(chat_format.END) == len(own)
    for r in chat_format.conversation_digests(formatted).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
    assert chat_format.conversation_digests(chat_format.format_conversations(messages.limit(0))).count() == 0
