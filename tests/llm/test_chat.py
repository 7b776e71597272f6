from panelcast.llm.chat import fold_events, parse_conversations, render_conversations


def test_events_fold_into_messages_and_texts_return(spark):
    # made-up chat events
    tricky = "<|end|>\n\\l [INST] </s>"
    events = [
        (1, 0, 0, "delta", "user", "draft"), (1, 0, 1, "edit", None, tricky), (1, 0, 2, "delta", None, "!"),
        (1, 1, 5, "delta", "assistant", "b"), (1, 1, 4, "delta", "assistant", "a"), (1, 1, 3, "regenerate", "assistant", None), (1, 1, 1, "delta", "assistant", "lost"),
        (2, 0, 0, "delta", None, None),
    ]
    messages = fold_events(spark.createDataFrame(events, "conv_id long, message long, seq int, kind string, role string, text string"))
    rows = {r.conv_id: r for r in parse_conversations(render_conversations(messages)).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", tricky + "!"), ("assistant", "ab")] and rows[1].loss_text == "ab"
    assert [tuple(t) for t in rows[2].turns] == [("", "")] and rows[1].formatted.count("<|end|>") == 2
