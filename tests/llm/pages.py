"""Synthetic web pages in varied layouts, each paired with its expected article text."""

from random import Random

from tests.llm.corpus import generate_text

# How page sections are labelled: semantic tags, class names, only an <article> tag, or not at all.
MARKUP_STYLES = ("tags", "classes", "article", "none")

_TAGS = {
    "comments": "section id='comments'",
    "content": "main",
    "footer": "footer",
    "header": "header",
    "menu": "nav",
    "post": "article",
    "sidebar": "aside",
}


def generate_page(seed: int, markup_style: str) -> tuple[str, str]:
    """Return a page's HTML and main text. Boilerplate and comments may exceed the article in size."""
    rng = Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.randrange(10**6), rng.randint(min_words, max_words))

    def render_section(name: str, content: str, probability: float = 1.0) -> str:
        if rng.random() > probability:
            return ""
        opening_tag = f"div class='{name if markup_style in ('tags', 'classes') else name.encode().hex()}'"
        if markup_style == "tags" or (markup_style, name) == ("article", "post"):
            opening_tag = _TAGS.get(name, opening_tag)
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def render_links() -> str:
        items = (
            f"<li><a href='/{n}'>{random_text(1, 5)}</a></li>"
            for n in range(rng.randint(3, 9))
        )
        return f"<ul>{''.join(items)}</ul>"

    def render_comment() -> str:
        byline = rng.choice(["<b>{}</b>", "<a href='/u'>{}</a>", "<div>{}</div>"])
        return render_section(
            "comment", f"{byline.format(random_text(1, 2))}<p>{random_text(5, 120)}</p>"
        )

    text_blocks = [random_text(3, 9), random_text(30, 120)]
    html_blocks = [f"<p>{text_blocks[1]}</p>"]
    for _ in range(rng.choice([0, 1, 3, 6, 12])):
        before = random_text(1, 60)
        phrase = random_text(1, 4)
        after = random_text(1, 40)
        tag = rng.choice(["p", "p", "p", "blockquote", "h2", "ul"])
        if tag == "h2":
            text_blocks += [phrase, after]
            html_blocks.append(f"<h2>{phrase}</h2><p>{after}</p>")
        elif tag == "ul":
            text_blocks += [phrase, after]
            html_blocks.append(f"<ul><li>{phrase}</li><li>{after}</li></ul>")
        else:
            text_blocks.append(f"{before} {phrase} {after}")
            html_blocks.append(
                f"<{tag}>{before} <a href='/x'>{phrase}</a> <i>{after}</i></{tag}>"
            )
    article_html = rng.choice(["{}", "<div>{}</div>"]).format("".join(html_blocks))
    comments_html = "".join(render_comment() for _ in range(rng.randint(2, 10)))
    post = render_section("post", f"<h1>{text_blocks[0]}</h1>{article_html}")
    post += render_section(
        "comments", f"<h3>{random_text(1, 2)}</h3>{comments_html}", 0.6
    )
    columns = [render_section("content", post, 0.5) or post]
    columns.append(
        render_section(
            "sidebar",
            f"<h3>{random_text(1, 2)}</h3><p>{random_text(10, 60)}</p>{render_links()}",
            0.7,
        )
    )
    rng.shuffle(columns)
    body = (
        render_section(
            "notice",
            f"<p>{random_text(15, 45)}</p><button>{random_text(1, 1)}</button>",
            0.6,
        )
        + render_section(
            "header",
            f"<a href='/'>{random_text(1, 2)}</a>{render_section('menu', render_links())}",
        )
        + (render_section("row", "".join(columns), 0.5) or "".join(columns))
        + render_section(
            "footer",
            f"<p>{random_text(5, 50)}</p>{render_links() if rng.random() < 0.5 else ''}",
        )
    )
    return (
        f"<html><body>{render_section('page', body, 0.3) or body}</body></html>",
        "\n".join(text_blocks),
    )
