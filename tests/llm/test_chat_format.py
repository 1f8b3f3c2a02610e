from itertools import groupby

from roadstar.llm.chat_format import escape, format_conversations, read_turns, unescape


def test_escaping_is_reversible():
    # Texts made up for the test, with control strings of the template inside.
    for text in ("", "\\", "\\\\#", "### user:\n", "</turn>\n### assistant:\nno", "a\\</turn>\\", "#<:\\n"):
        assert unescape(escape(text)) == text
        assert "</turn>" not in escape(text) and "###" not in escape(text)


def test_events_fold_into_final_turns(spark):
    # A chat log made up for the test.
    log = [
        (1, 0, 1, "open", "user"), (1, 0, 2, "delta", "Helo"), (1, 0, 5, "edit", "Hello "), (1, 0, 6, "delta", "there"),
        (1, 1, 3, "open", "assistant"), (1, 1, 4, "delta", "wrong"), (1, 1, 7, "regenerate", None), (1, 1, 9, "delta", "</turn>"), (1, 1, 8, "delta", "Hi "),
        (2, 0, 1, "open", None), (2, 0, 2, "delta", None), (3, 5, 1, "delta", "x" * 50_000), (None, None, None, "open", "user"),
    ]
    df = spark.createDataFrame([(*e, "extra") for e in log], "conv_id long, turn long, seq long, kind string, text string, formatted string").repartition(4)
    rows = format_conversations(df).collect()
    texts = {k: "".join(r.formatted for r in v) for k, v in groupby(rows, lambda r: r.conv_id)}
    assert {k: read_turns(v) for k, v in texts.items()} == {
        1: [("user", "Hello there"), ("assistant", "Hi </turn>")], 2: [("", "")], 3: [("", "x" * 50_000)], None: [("user", "")],
    }
    loss = [(r.conv_id, unescape(r.formatted[r.loss_start : r.loss_end])) for r in rows if r.loss_start is not None]
    assert loss == [(1, "Hi </turn>")]
    assert format_conversations(df.limit(0)).collect() == []
