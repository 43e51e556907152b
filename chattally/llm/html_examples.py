"""Build training examples for the block labeller from an unlabelled crawl.

Pages with semantic markup are labelled from that markup. They do not represent the many pages
without it, so words from the crawl also fill synthetic layouts where the article position is known.
"""

from __future__ import annotations

import html
from dataclasses import dataclass
from random import Random

from chattally.llm.html_blocks import FRAME_PREFIX, Block, extract_text_blocks

Example = tuple[list[Block], list[bool]]


@dataclass(frozen=True)
class _BoilerplateSpec:
    tag: str
    names: str
    phrases: str


# Semantic tag, common class names and stock phrases for each kind of boilerplate.
_BOILERPLATE_SPECS = {
    "menu": _BoilerplateSpec(
        "nav",
        "nav navbar navigation menu topnav breadcrumb breadcrumbs pagination pager toolbar skip",
        "Home|About us|Contact|News|Log in|Next page|Skip to content|Products|Help",
    ),
    "header": _BoilerplateSpec(
        "header",
        "header masthead banner logo brand topbar tagline",
        "Welcome to our site|Sign in",
    ),
    "footer": _BoilerplateSpec(
        "footer",
        "footer foot contentinfo copyright legal colophon",
        "© 2024 All rights reserved.|Copyright|Privacy policy|Terms of use|Imprint|Powered by",
    ),
    "sidebar": _BoilerplateSpec(
        "aside",
        "sidebar side aside complementary widget related recommended popular trending teaser rail",
        "Related articles|Most read|You may also like|Read more|Recent posts|Archives|Categories",
    ),
    "notice": _BoilerplateSpec(
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer hidden",
        "We use cookies to improve your experience.|Accept all cookies|Please enable JavaScript.",
    ),
    "advert": _BoilerplateSpec(
        "aside",
        "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
        "Advertisement|Sponsored|Buy now and save 50%!|Limited offer|Click here",
    ),
    "form": _BoilerplateSpec(
        "form",
        "form search newsletter subscribe signup login",
        "Subscribe to our newsletter|Your email address|Search|Sign up|Submit|Password",
    ),
    "sharing": _BoilerplateSpec(
        "footer",
        "share sharing social tags byline meta",
        "Share this article|Follow us|Print|Tags:|Posted by|Filed under",
    ),
    "comments": _BoilerplateSpec(
        "",
        "comment comments commentlist reply replies discussion responses respond",
        "Comments|Reply|Leave a comment|wrote:|says:|2 days ago|Great post, thanks!",
    ),
}
_ARTICLE_NAMES = "article content main post entry story body text prose".split()
_NEUTRAL_NAMES = (
    "container wrapper page site row col inner box block section item area".split()
)
_BOILERPLATE_MARKERS = {spec.tag for spec in _BOILERPLATE_SPECS.values()} | {
    "button",
    "label",
}
_BOILERPLATE_MARKERS |= {
    f".{name}" for spec in _BOILERPLATE_SPECS.values() for name in spec.names.split()
}
# Private-use character that identifies the article blocks in a synthetic layout.
_ARTICLE_SENTINEL = chr(0xE000)


def label_from_markup(blocks: list[Block]) -> Example | None:
    """Label non-boilerplate blocks inside ``article`` as main content, falling back to ``main``."""
    for container in ("article", "main"):
        labels = [_is_inside(container, block.element.path) for block in blocks]
        if any(labels):
            return blocks, labels
    return None


def generate_synthetic_pages(words: list[str], count: int, seed: int) -> list[Example]:
    """Generate labelled pages from ``words`` with semantic, class-only or generic markup."""
    rng = Random(seed)
    boilerplate_words = (
        " ".join(spec.phrases for spec in _BOILERPLATE_SPECS.values())
        .replace("|", " ")
        .split()
    )
    crawl_words = [html.escape(word) for word in words if _ARTICLE_SENTINEL not in word]
    random_words = [f"{rng.getrandbits(4 * rng.randint(2, 9)):x}" for _ in range(3000)]
    word_pool = (
        boilerplate_words
        + random_words
        + (rng.choices(crawl_words, k=9000) if crawl_words else [])
    )
    examples = []
    for _ in range(count):
        blocks = extract_text_blocks(_LayoutGenerator(rng, word_pool).page())
        labels = [_ARTICLE_SENTINEL in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_ARTICLE_SENTINEL, "")
        examples.append((blocks, labels))
    return examples


def is_boilerplate(path: frozenset[str]) -> bool:
    """Return whether the path contains a tag or name that typically indicates boilerplate."""
    ignored_markers = {"header", ".header"} if "h1" in path else set()
    return not _BOILERPLATE_MARKERS.isdisjoint(path - ignored_markers)


def _is_inside(container: str, path: frozenset[str]) -> bool:
    return not is_boilerplate(path) and not path.isdisjoint(
        (container, FRAME_PREFIX + container)
    )


def _wrap_in_tags(tags: str, content: str) -> str:
    for tag in reversed(tags.split()):
        content = f"<{tag}>{content}</{tag}>"
    return content


class _LayoutGenerator:
    def __init__(self, rng: Random, words: list[str]):
        self._random, self._words = rng, words
        self._style = rng.choice(["semantic", "semantic", "named", "bare"])
        self._unmarked = 0.0

    def page(self) -> str:
        article = self._article()
        if self._chance(0.06):
            return article
        # Boilerplate often lacks descriptive markup even when the article has it.
        self._unmarked = self._random.choice([0, 0, 0.3, 0.8])
        main_column = self._some("menu", "advert", each=0.15) + article
        main_column += self._some("sharing", "sidebar", "advert", "form", each=0.2)
        main_column += self._some("comments", each=0.5)
        if self._style == "semantic" and self._chance(0.4):
            main_column = f"<main>{main_column}</main>"
        columns = [self._some("sidebar", "menu", each=0.25), self._wrapped(main_column)]
        columns.append(self._some("sidebar", "advert", each=0.35))
        if self._style != "semantic" and self._chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        top = self._some("header", "menu", "notice", "advert", each=0.55)
        bottom = self._some("form", "notice", "menu", each=0.15) + self._some(
            "footer", each=0.85
        )
        return self._wrapped(top + self._wrapped("".join(columns)) + bottom)

    def _article(self) -> str:
        tags = self._random.choice(["h1"] * 12 + ["h2", "h2", "p b"])
        headline = _wrap_in_tags(tags, self._article_text(12)) * self._chance(0.9)
        if tags == "h1" and self._chance(0.25):
            headline += self._some("sharing", each=0.5)
            headline = self._marked("header", ["header"], headline)
        body = self._body()
        if self._chance(0.3):
            body = self._marked("", _ARTICLE_NAMES, body)
        body += self._some("sharing", "advert", "comments", "footer", each=0.1)
        semantic_tag = self._random.choice(["article", "article", "article", "main"])
        if self._chance(0.12):
            return headline + self._marked(semantic_tag, _ARTICLE_NAMES, body)
        if self._chance(0.25 if self._style == "bare" else 0.07):
            return headline + body
        return self._marked(semantic_tag, _ARTICLE_NAMES, headline + body)

    def _body(self) -> str:
        extra_passages = range(self._random.choice([0, 1, 2, 3, 4, 6, 8, 12]))
        if self._chance(0.1):
            return self._article_text(120) + "".join(
                f"<br>{self._text(80)}" for _ in extra_passages
            )
        tags = self._random.choice(
            ["p"] * 9 + ["div", "div p", "section p", "section div p"]
        )
        body = _wrap_in_tags(tags, self._article_text(120))
        for _ in extra_passages:
            body += _wrap_in_tags("section" * self._chance(0.08), self._passage(tags))
            body += self._some(
                "advert", "sidebar", "sharing", "form", "notice", "menu", each=0.015
            )
        return body

    def _passage(self, tags: str) -> str:
        make_text = self._article_text
        kind = self._random.randrange(20)
        inline_tag = self._random.choice(
            ["a", "a", "a", "b", "em", "strong", "span", "i", "code"]
        )
        if kind == 0:
            items = "".join(
                _wrap_in_tags("li", make_text(15)) for _ in self._times(2, 5)
            )
            return _wrap_in_tags(self._random.choice(["ul", "ol"]), items)
        if kind == 1:
            rows = (
                f"<tr><th>{make_text(3)}<td>{make_text(6)}</tr>"
                for _ in self._times(1, 3)
            )
            return _wrap_in_tags("table", "".join(rows))
        if kind < 4:
            return _wrap_in_tags(
                "blockquote p" if kind == 2 else "figure figcaption", make_text(40)
            )
        if kind < 7:
            return _wrap_in_tags(
                self._random.choice(["h2", "h2", "h3", "h4", "pre"]), make_text(9)
            )
        if kind < 10:
            return _wrap_in_tags(
                tags,
                f"{make_text(60)} {_wrap_in_tags(inline_tag, self._text(5))} {self._text(40)}",
            )
        if kind < 12 and (inline_tag != "a" or self._style != "bare"):
            return _wrap_in_tags(f"{tags} {inline_tag}", make_text(100))
        return _wrap_in_tags(tags, make_text(150))

    def _furniture(self, kind: str) -> str:
        spec = _BOILERPLATE_SPECS[kind]

        def make_line(tags: str, max_words: int, is_link: bool = False) -> str:
            tag = self._random.choice(tags.split("|"))
            text = self._text(max_words)
            if self._chance(0.75 if self._style == "bare" else 0.3):
                phrase = self._random.choice(spec.phrases.split("|"))
                text = (
                    f"{phrase} {text}"
                    if max_words > 5 and self._chance(0.7)
                    else phrase
                )
            return _wrap_in_tags(tag + " a" * is_link, text)

        def make_links(max_words: int) -> str:
            tag = self._random.choice(["li", "li", "span", "div"])
            items = " ".join(make_line(tag, max_words, True) for _ in self._times(2, 6))
            return f"<ul>{items}</ul>" if tag == "li" else items

        def make_comment() -> str:
            comment_html = make_line("div|b|p|h4", 3) * self._chance(0.8) + make_line(
                "p|p|div", 90
            )
            return self._marked("article", ["comment", "item"], comment_html)

        heading = make_line("h2|h3|h4", 3) * self._chance(0.6)
        match kind:
            case "menu":
                content = make_links(2)
            case "header":
                content = make_line("h1|h2|div", 4, self._chance(0.5))
                content += make_line("p", 12) * self._chance(0.5)
            case "sidebar":
                teasers = "".join(
                    make_line("p|div|article", 60) for _ in self._times(0, 2)
                )
                content = (
                    heading
                    + teasers
                    + make_links(9) * (not teasers or self._chance(0.6))
                )
            case "form":
                content = (
                    heading
                    + make_line("p|label", 20)
                    + "<input>"
                    + make_line("button", 2)
                )
            case "comments":
                content = heading + "".join(make_comment() for _ in self._times(1, 5))
            case _:
                content = make_line("p|div|", 40, self._chance(0.2)) + make_links(
                    3
                ) * self._chance(0.3)
        return self._marked(spec.tag, spec.names.split(), self._wrapped(content))

    def _marked(self, tag: str, class_names: list[str], content: str) -> str:
        class_name = self._random.choice(class_names)
        if self._chance(0.35):
            class_name += "-" + self._random.choice(_NEUTRAL_NAMES + _ARTICLE_NAMES)
        if self._style == "bare" or self._chance(self._unmarked):
            tag = self._random.choice(["div"] * 6 + ["section", "center"])
            class_name = self._random.choice([*_NEUTRAL_NAMES, *[""] * 20])
        elif self._style == "semantic" and tag and self._chance(0.7):
            class_name *= self._chance(0.3)
        else:
            tag = self._random.choice(["div"] * 4 + ["section"])
            if content.startswith("<p>") and content.count("<") == 2:
                tag, content = "p", content[3:-4]
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        class_names = self._random.sample(
            _NEUTRAL_NAMES + _ARTICLE_NAMES, self._random.randrange(6)
        )
        return (
            f'<div class="{" ".join(class_names)}">{content}</div>'
            if self._chance(0.3)
            else content
        )

    def _some(self, *kinds: str, each: float) -> str:
        selected_kinds = [kind for kind in kinds if self._chance(each)]
        self._random.shuffle(selected_kinds)
        return "".join(map(self._furniture, selected_kinds))

    def _article_text(self, max_words: int) -> str:
        """Generate article text prefixed with the sentinel.

        Pages with descriptive markup occasionally use a boilerplate phrase here, so the model
        learns to weight markup above wording.
        """
        if self._style != "bare" and self._chance(0.06):
            spec = self._random.choice(list(_BOILERPLATE_SPECS.values()))
            return _ARTICLE_SENTINEL + self._random.choice(spec.phrases.split("|"))
        return _ARTICLE_SENTINEL + self._text(max_words if self._chance(0.85) else 4)

    def _text(self, max_words: int) -> str:
        words = self._random.choices(self._words, k=self._random.randint(1, max_words))
        return " ".join(words) + "." * self._chance(0.85 if max_words > 15 else 0.2)

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
