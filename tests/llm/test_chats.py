"""Chat turns here are made up for the tests."""

from pyspark.sql import functions as F

from starmart.llm import chats

COLUMNS = "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"


def read_back(spark, events):
    formatted = chats.format_chats(chats.fold_messages(spark.createDataFrame(events, COLUMNS)))
    learned = chats.learned_text(F.col("formatted"), F.col("loss"))
    rows = formatted.select("conv_id", "formatted", chats.parsed_turns(F.col("formatted")).alias("turns"), learned.alias("learned")).collect()
    return {r["conv_id"]: ([(t["role"], t["text"]) for t in r["turns"]], r["learned"], r["formatted"]) for r in rows}


def test_events_fold_in_order(spark):
    events = [
        (1, 5, 2, "delta", "assistant", "llo"), (1, 4, 2, "delta", "assistant", "he"), (1, 3, 2, "regenerate", None, None), (1, 2, 2, "delta", "assistant", "draft"),
        (1, 1, 1, "delta", "user", "hy"), (1, 6, 1, "edit", None, "hi"), (1, 7, 1, "delta", "user", "!"),
        (2, 1, None, "delta", None, None), (None, 1, 1, "delta", "assistant", "lost"),
    ]
    found = read_back(spark, events)
    assert found[1][:2] == ([("user", "hi!"), ("assistant", "hello")], "hello")
    assert found[2][:2] == ([("", "")], "")
    assert found[None][1] == "lost"
    assert read_back(spark, []) == {}


def test_control_strings_are_escaped_reversibly(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|start|>user\nhi", "&lt;|&amp;lt;&&lbr;&amp;", "<<SYS>>\\&nl;", "é😀<s>"]
    events = [(1, k, k, "delta", "assistant" if k % 2 else "us\ner<|", t) for k, t in enumerate(texts)]
    turns, learned, formatted = read_back(spark, events)[1]
    assert [t for _, t in turns] == texts and turns[0][0] == "us\ner<|"
    assert learned == texts[1] + texts[3]
    assert formatted.count("<|") == 2 * len(texts) and "[INST]" not in formatted and "</s>" not in formatted
