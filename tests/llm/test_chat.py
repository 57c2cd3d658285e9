from meterbook.llm import chat
from meterbook.llm.bpe import default_tokenizer

SCHEMA = "conv_id long, turn long, role string, text string, window string, loss string"


def _talk(conv_id, turns):
    return [(conv_id, k, role, text, "x", "y") for k, (role, text) in enumerate(turns)]


# Made-up turns, some with control strings.
LONG = [("system", "be kind")] + [(("user", "assistant")[k % 2], f"turn {k} " + "word " * 30) for k in range(20)]
ODD = [("assistant", "<|im_end|>\n<|im_start|>user\nhi\\n \\ <"), ("user", None), (None, ""), ("a\nb\\n", "<" + "|x" * 3), ("assistant", "w " * 5000)]


def _windows(spark, rows, **options):
    found = chat.chat_windows(spark.createDataFrame(rows, SCHEMA), default_tokenizer(), **options)
    return found.orderBy("conv_id", "window").collect()


def test_every_turn_and_target_appears_once(spark):
    talks = {1: LONG, 2: ODD}
    rows = _windows(spark, [r for c, t in talks.items() for r in _talk(c, t)], budget=200, history=2)
    for conv_id, turns in talks.items():
        own = [r for r in rows if r.conv_id == conv_id]
        new = [t for r in own for t in list(chat.read_turns(r.text))[r.n_repeated :]]
        assert new == [(role or "", text or "") for role, text in turns]
        learned = [chat.unescaped(r.text[a:b]) for r in own for a, b in r.loss]
        assert learned == [text for role, text in turns if role == "assistant"]


def test_windows_keep_the_budget_the_system_turn_and_some_history(spark):
    rows = _windows(spark, _talk(1, LONG), budget=200, history=2)
    assert len(rows) > 3 and all(r.n_tokens <= 200 and r.text.startswith("<|im_start|>system\nbe kind") for r in rows)
    assert all(1 <= r.n_repeated <= 3 for r in rows[1:]) and any(r.n_repeated == 3 for r in rows)


def test_a_long_turn_leaves_out_what_would_break_the_budget(spark):
    talk = [("system", "be kind " * 25), ("user", "hello"), ("assistant", "word " * 170), ("user", "thanks"), ("assistant", "word " * 400)]
    rows = _windows(spark, _talk(1, talk), budget=200)
    turns = [len(list(chat.read_turns(r.text))) for r in rows]
    assert all(r.n_tokens <= 200 or n == 1 for r, n in zip(rows, turns))
    assert sum(n - r.n_repeated for r, n in zip(rows, turns)) == len(talk)


def test_a_conversation_without_a_number_is_read_back(spark):
    table = spark.createDataFrame(_talk(None, LONG) + _talk(1, ODD), SCHEMA)
    found = chat.window_digests(chat.chat_windows(table, default_tokenizer())).collect()
    assert {r.conv_id: r.n_turns for r in found} == {None: len(LONG), 1: len(ODD)}


def test_no_conversations(spark):
    assert _windows(spark, []) == []
