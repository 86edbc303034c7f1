"""Chat windows hold every turn once, within the budget; the turns are made up and imitate control strings."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from terrapix.llm import chat, html_content


def test_every_turn_is_new_once_and_read_back_exactly(spark):
    rng = random.Random(2)
    words = ["a", "<|end|>", "<\\|", "<", "|>", "\\", "hello world", "<|turn|>", "é\n"]
    text = lambda: " ".join(rng.choices(words, k=rng.choice([0, 3, 20, 60, 300])))
    turns = [(c, t, rng.choice(["user", "assistant"]) if t else "system", text()) for c in range(20) for t in range(rng.choice([1, 3, 40]))]
    turns += [(None, 1, "user", "no id"), (None, 2, "assistant", "yes")]
    frame = spark.createDataFrame(turns + [(99, None, None, None)], "conv_id long, turn long, role string, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found, trained, wanted = defaultdict(list), defaultdict(str), defaultdict(list)
    for row in chat.chat_windows(frame, ranks, budget=400, history=100).orderBy("conv_id", "window").collect():
        found[row["conv_id"]] += chat.read_window(row["formatted"])
        trained[row["conv_id"]] += "".join(chat.unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss"])
    for conversation, _, role, said in turns:
        wanted[conversation].append((role, said))
    wanted[99] = [("", "")]
    assert found == wanted
    assert all(trained[c] == "".join(t for r, t in said if r == "assistant") for c, said in wanted.items())
    assert chat.chat_windows(frame.limit(0), ranks).count() == 0


def test_windows_keep_to_the_budget_and_are_well_filled(spark):
    import tiktoken

    from terrapix.llm.bpe import read_ranks
    from terrapix.llm.pretokens import SPLIT_PATTERN

    rng = random.Random(4)
    turns = [(c, t, "system" if t == 0 and c % 2 else "user", "word " * rng.choice([5, 40, 90, 380 * (c == 3)])) for c in range(8) for t in range(40)]
    turns += [(8, 0, "system", "rule " * 380), (8, 1, "user", "word " * 90), (8, 2, "user", "word " * 20)]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ranks, budget=400, history=100).collect()
    sizes = [sum(len(bpe.encode_ordinary(text)) + chat.MARKS for _, _, text in chat._turn.findall(w["formatted"])) for w in windows]
    assert max(sizes) <= 400
    assert all("<|context|>system" in w["formatted"] for w in windows if w["conv_id"] == 1 and w["window"] > 0)
    single = [w for w in windows if w["conv_id"] == 0 and len(chat.read_window(w["formatted"])) == 1]
    assert len(single) <= 1


def test_page_markup_with_odd_quotes_and_unclosed_elements():
    def text(page):
        return [t for _, t in html_content.parse_page(page)[1]]

    assert text("<p title=it's>One</p><p title=\"a > b\">Two<p title='x>Three") == ["One", "Two", "Three"]
    assert text("<html><head><title>T</title><meta x=1><h1>One</h1><p>Two") == ["One", "Two"]
    assert text("<p>One<button>Menu<p>Two</p><button>x</button><p>Three") == ["One", "Two", "Three"]
    assert text("<p>One<svg><path d=''/></svg> two<script>'<p>'</script></p>") == ["One two"]
    assert len(text("<p " + "a='b' =\"" * 20_000)) == 1  # a tag that never ends is text, and is read in one go


def test_page_text_of_a_layout_like_the_labelled_ones(spark):
    page = (
        "<body><nav><ul><li><a href=/>{0}</a></li></ul></nav><script>if (a < b) '</p>'</script>"
        '<article{1}><h1>{0} title</h1><p>First &amp; {0}, long enough.<br>Next&nbsp;line.<p>Second one, with <b>bold</b>face.</article>'
        '<div class="comments"{2}><p>{0} I disagree.</p></div><footer{2}>&copy; {0}</footer>'
    )
    labelled = [(page.format(w, ' data-label="main"', ' data-label="other"'),) for w in ("one", "two", "three")]
    model = html_content.train_content_model(spark.createDataFrame(labelled, "html string"))
    pages = spark.createDataFrame([(1, page.format("four", "", "")), (2, None), (3, "")], "page_id long, html string")
    texts = {r["page_id"]: r["text"] for r in html_content.extract_main_text(pages, model).collect()}
    assert texts == {1: "four title\nFirst & four, long enough. Next line.\nSecond one, with boldface.", 2: "", 3: ""}
