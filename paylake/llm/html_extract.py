"""Main text of web pages by a conditional random field over their leaf blocks.

A page becomes a sequence of leaf blocks: pieces of text between block-level tags. Each block has
features of its ancestors (tag names and words of their class, id and role) and of its text. A
linear-chain conditional random field, trained on labelled pages, decides with a Viterbi search which
blocks are article text.
"""

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text of the page. They don't end the block that they stand in.
SKIPPED = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "select", "textarea", "canvas", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: What can stand in a page's head; any other tag ends it, as authors may leave out ``</head>`` and ``<body>``.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Tags that a new block of the same kind closes, as HTML lets authors leave the end tag out.
CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}
#: Elements that begin and end a block of text. All others run on within a line.
BLOCK = ENDS_PARAGRAPH | set(CLOSING) | {
    "body", "button", "caption", "center", "details", "dialog", "dir", "figcaption", "hgroup", "html", "input", "legend", "menu", "option",
    "search", "summary", "tbody", "tfoot", "thead", "video", "audio",
}
#: Ancestor names kept for a block; a page nested deeper than any real one has no more.
MOST_NAMES = 200


class Blocks(HTMLParser):
    """Leaf blocks of a page: ``text``, ancestor ``names``, characters inside links, and a training label.

    Each element keeps the names of all elements around it, shared with its parent where it adds none, so
    that time grows with the page's length however deeply its elements nest.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[int] = []
        self.count: Counter[str] = Counter()
        self.found: list[tuple[str, frozenset[str], int, bool]] = []
        self.made: dict[tuple[frozenset[str], str], frozenset[str]] = {}
        self.text: list[str] = []
        self.linked, self.skipped = 0, 0
        self.feed(closable(html))
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            names = self.open[-1][1] if self.open else frozenset()
            own = f"in <{self.open[self.blocks[-1]][0]}>" if self.blocks else "in nothing"
            if (names, own) not in self.made:
                self.made[names, own] = (names | {own}) - {"gold", "dross"}
            self.found.append((text, self.made[names, own], self.linked, "gold" in names and "dross" not in names))
        self.text, self.linked = [], 0

    def leave(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.count[tag] -= 1
            self.skipped -= tag in SKIPPED
        del self.open[at:]
        while self.blocks and self.blocks[-1] >= at:
            self.blocks.pop()

    def leave_head(self) -> None:
        if self.count["head"]:
            self.leave(next(i for i, (tag, _) in enumerate(self.open) if tag == "head"))

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCK:
            self.flush()
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in VOID:
            return
        above = self.open[self.blocks[-1]][0] if self.blocks else ""
        if above in CLOSING.get(tag, ()) or (above == "p" and tag in ENDS_PARAGRAPH):
            self.leave(self.blocks[-1])
        words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower() if attrs else ""
        names = self.open[-1][1] if self.open else frozenset()
        key = (names, f"<{tag}>{words}")
        if key not in self.made:
            new = {f"<{tag}>", *re.findall(r"[a-z]+", words)} - names
            self.made[key] = names | new if new and len(names) < MOST_NAMES else names
        names = self.made[key]
        if tag in BLOCK:
            self.blocks.append(len(self.open))
        self.open.append((tag, names))
        self.count[tag] += 1
        self.skipped += tag in SKIPPED

    def handle_endtag(self, tag):
        if tag in BLOCK:
            self.flush()
        if self.count[tag]:
            self.leave(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def handle_data(self, data):
        if self.skipped and self.open[-1][0] == "head" and data.strip():
            self.leave_head()
        if not self.skipped:
            self.text.append(data)
            if self.count["a"]:
                self.linked += len(data.strip())


def closable(html: str) -> str:
    """The page without comments that never end, and with ``<`` as text where no tag can end any more.

    The parser would look for their end again and again, up to the end of the page.
    """
    end = html.rfind("-->") + 1
    html = html[:end] + html[end:].replace("<!--", " ")
    end = html.rfind(">") + 1
    return html[:end] + html[end:].replace("<", "&lt;")


def features(block: tuple, place: int, count: int) -> list[str]:
    """Names of what is true of a block."""
    text, names, linked, _ = block
    words = text.count(" ") + 1
    return [
        "any", *names, f"words {min(6, words.bit_length())}", f"links {min(3, 4 * linked // len(text))}", f"ends {text[-1] in '.!?…。:;\"”'}",
        f"sign {bool(re.search('[©|»]', text))}", f"first {place == 0}", f"last {place == count - 1}",
    ]


#: Names on fewer training pages than this say nothing about other pages.
RARE = 4


class Crf:
    """Linear-chain conditional random field with two labels: 0 for surroundings, 1 for article text."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.names, self.weights, self.steps = names, weights, steps

    @classmethod
    def fit(cls, pages: list[list[tuple]], rounds: int = 120, rate: float = 0.15, decay: float = 0.01) -> "Crf":
        """Maximum likelihood with a quadratic penalty, by full gradients from the forward-backward sums."""
        rows = [[features(b, i, len(p)) for i, b in enumerate(p)] for p in pages]
        pages_with = Counter(n for p in rows for n in {n for b in p for n in b})
        names = {n: i for i, n in enumerate(sorted(n for n, k in pages_with.items() if k >= RARE))}
        longest = max(map(len, pages))
        x, real = np.zeros((len(pages), longest, len(names)), np.float32), np.zeros((len(pages), longest), bool)
        y = np.zeros((len(pages), longest), np.int64)
        for i, page in enumerate(rows):
            real[i, : len(page)] = True
            for j, block in enumerate(page):
                x[i, j, [names[n] for n in block if n in names]] = 1
                y[i, j] = pages[i][j][3]
        gold, both = np.eye(2)[y] * real[..., None], real[:, 1:] & real[:, :-1]
        seen = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        theta = [np.zeros((len(names), 2)), np.zeros((2, 2))]
        moments = [[np.zeros_like(t), np.zeros_like(t)] for t in theta]
        for step in range(1, rounds + 1):
            scores = (x @ theta[0]) * real[..., None]
            forward, backward = np.zeros(scores.shape), np.zeros(scores.shape)
            forward[:, 0] = scores[:, 0]
            for t in range(1, longest):
                into = np.logaddexp(*(forward[:, t - 1, a, None] + theta[1][a] for a in (0, 1))) + scores[:, t]
                forward[:, t] = np.where(real[:, t, None], into, forward[:, t - 1])
                s = longest - 1 - t
                out = np.logaddexp(*(theta[1][:, b] + (scores[:, s + 1, b] + backward[:, s + 1, b])[:, None] for b in (0, 1)))
                backward[:, s] = np.where(real[:, s + 1, None], out, 0)
            total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None, None]
            single = np.exp(forward + backward - total) * real[..., None]
            pairs = forward[:, :-1, :, None] + theta[1] + (scores + backward)[:, 1:, None, :] - total[..., None]
            expected = (np.exp(np.minimum(pairs, 0)) * both[..., None, None]).sum((0, 1))
            slopes = [np.einsum("ptf,ptl->fl", x, gold - single) / len(pages), (seen - expected) / len(pages)]
            for t, slope, m in zip(theta, slopes, moments):
                slope = slope - decay * t
                m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.99 * m[1] + 0.01 * slope**2
                t += rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        return cls(names, *theta)

    def decode(self, blocks: list[tuple]) -> list[bool]:
        """Most likely labels of a page's blocks."""
        steps, back, now = self.steps.tolist(), [], [0.0, 0.0]
        for i, block in enumerate(blocks):
            own = self.weights[[self.names[n] for n in features(block, i, len(blocks)) if n in self.names]].sum(0).tolist()
            came = [int(i > 0 and now[1] + steps[1][b] > now[0] + steps[0][b]) for b in (0, 1)]
            now = [now[came[b]] + (steps[came[b]][b] if i else 0) + own[b] for b in (0, 1)]
            back.append(came)
        label, labels = int(now[1] > now[0]), []
        for came in reversed(back):
            labels.append(bool(label))
            label = came[label]
        return labels[::-1]


#: Class names of elements around an article, and of elements that hold it, as sites commonly use them.
AROUND = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie copyright disqus footer form header login "
    "masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo related reply search share sidebar "
    "signup social sponsor sponsored subscribe tags toolbar widget"
).split()
HOLDING = "article body content entry main page post story text".split()


SEMANTIC = "article aside footer form header main nav section".split()


def anonymous(html: str, rng: random.Random) -> str:
    """The page with ``div`` for its semantic tags and a random name for each class and id name, but for training labels."""
    html = re.sub(rf"<(/?)(?:{'|'.join(SEMANTIC)})\b", r"<\1div", html)
    named: dict[str, str] = {"gold": "gold", "dross": "dross"}
    new = lambda word: named.setdefault(word, "".join(rng.choices("bcdfghjklmnpqrstvwxyz", k=6)))
    return re.sub(r"""\b(class|id)=(["'])(.*?)\2""", lambda m: f'{m[1]}="{" ".join(map(new, m[3].split()))}"', html)


def labelled_pages(texts: list[str], count: int, seed: int = 1) -> Iterator[str]:
    """Training pages: given sentences laid out as sites do, article text inside ``gold`` and outside ``dross``.

    Half of them are anonymous, so that the model also learns to tell an article by its text and links.
    """
    rng = random.Random(seed)
    said = lambda low, high: escape(" ".join(rng.choice(texts) for _ in range(rng.randint(low, high))))
    short = lambda: escape(" ".join(rng.choice(texts).split()[: rng.randint(1, 5)]))

    def around(tags: tuple[str, ...]) -> str:
        tag, name = rng.choice(tags), rng.choice(AROUND)
        label = rng.choice(["dross", f'dross" id="{name}', f"dross {name} {rng.choice(AROUND)}"]) if tag not in ("div", "section") else f"dross {name}"
        inside = rng.choice([
            lambda: "<ul>" + "".join(f'<li><a href="/">{short()}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>",
            lambda: f"<p>{said(1, 2)}</p>", lambda: "".join(f"<div><b>{short()}</b><p>{said(1, 3)}</p></div>" for _ in range(rng.randint(1, 4))),
            lambda: f"{said(1, 1)}", lambda: f"<h3>{short()}</h3><p>{said(1, 2)}</p><a href='/'>{short()}</a>",
            lambda: f"<label>{short()}</label><input><button>{short()}</button>", lambda: f"&copy; {short()} | {said(1, 1)}",
        ])()
        return f'<{tag} class="{label}">{inside}</{tag}>'

    for _ in range(count):
        blocks = [f"<h1>{said(1, 1)}</h1>"] * (rng.random() < 0.8)
        for _ in range(rng.randint(1, 9)):
            blocks.append(rng.choice([
                lambda: f"<p>{said(1, 6)}</p>", lambda: f"<p>{said(1, 6)}</p>", lambda: f"<p><b>{said(1, 1)}<br>", lambda: f"<h2>{short()}</h2>",
                lambda: f"<ul><li>{said(1, 1)}</li><li>{short()}</li></ul>", lambda: f"<blockquote>{said(1, 2)}</blockquote>",
                lambda: f"<p>{said(1, 2)} <a href='/'>{short()}</a> {said(1, 1)}</p>", lambda: f"<p>{short()}</p>",
            ])())
            if rng.random() < 0.1:
                blocks.append(around(("aside", "div", "form")))
        tag = rng.choice(("article", "article", "main", "div", "section"))
        name = rng.choice(HOLDING) if tag == "div" or rng.random() < 0.4 else ""
        before = [around(("nav", "header", "div", "aside", "form", "section")) for _ in range(rng.randint(0, 3))]
        after = [around(("footer", "div", "aside", "section", "form", "nav")) for _ in range(rng.randint(0, 4))]
        page = f'<html><head><title>{short()}</title></head><body>{"".join(before)}<{tag} class="gold {name}">{"".join(blocks)}</{tag}>{"".join(after)}</body></html>'
        yield anonymous(page, rng) if rng.random() < 0.5 else page


def train(pages: DataFrame, sample: int = 200, layouts: int = 400, longest: int = 100_000, html_col: str = "html") -> Crf:
    """Model from ``layouts`` labelled pages, written with sentences of about ``sample`` pages.

    The sample is drawn by a hash of pages up to ``longest`` characters, so it doesn't depend on order.
    """
    known = pages.select(F.col(html_col).alias("html")).where(F.length("html").between(1, longest))
    share = sample / max(1, known.count())
    rows = known.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) / (1 << 30) < share).collect()
    texts = sorted({s for r in rows for b in Blocks(r["html"]).found for s in re.findall(r"[^.!?]{2,200}[.!?]", b[0])})
    texts = texts or ["A page needs some text.", "Here is more of it, with a comma.", "Short one."]
    return Crf.fit([Blocks(h).found for h in labelled_pages(texts, layouts)])


def extract_main_text(pages: DataFrame, model: Crf, carry: tuple[str, ...] = (), id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: its id, ``text`` and the ``carry`` columns.

    Character references are decoded, white space inside a block becomes one blank, and blocks are
    joined by an empty line. A null or empty page and one without article text give an empty text. An
    empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch["html"]:
                blocks = Blocks(html.as_py() or "").found
                texts.append("\n\n".join(b[0] for b, main in zip(blocks, model.decode(blocks)) if main))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string()), batch["rest"]], names=["id", "text", "rest"])

    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(html_col).alias("html"), F.struct(F.lit(0).alias("_"), *carry).alias("rest"))
    found = pages.mapInArrow(run, f"id long, text string, rest {pages.schema['rest'].dataType.simpleString()}")
    return found.select(F.col("id").alias(id_col), "text", *[F.col(f"rest.{c}").alias(c) for c in carry])
