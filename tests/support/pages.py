"""Render review and listing pages for tests. All names and texts are synthetic."""


def artist_credit(name, link=None):
    return f'<a href="{link}">{name}</a>' if link is not None else name


def entries(css_class, items):
    return (
        ""
        if items is None
        else f'<ul class="{css_class}">{"".join(f"<li>{item}</li>" for item in items)}</ul>'
    )


def element(tag, css_class, text):
    return "" if text is None else f'<{tag} class="{css_class}">{text}</{tag}>'


def release(
    title="First Light", score="8.4", years="• 2015", labels=("Olm Tapes",), badge=None
):
    """Render the tombstone (metadata block) of a release. Fields passed as None are omitted."""
    parts = [
        element("h1", "single-album-tombstone__review-title", title),
        element("span", "score-box", "Score"),
        element("span", "score", score),
        element("p", "bnm-txt", badge),
        entries("labels-list", labels),
        element("span", "single-album-tombstone__meta-year", years),
    ]
    return element("div", "single-album-tombstone", "".join(parts))


def review_page(
    releases=(release(),),
    artists=(artist_credit("Olm", "/artists/7-olm/"),),
    authors=("Ana Reed",),
    genres=("Rock",),
    date="2015-03-04T05:00:00",
    abstract="A short summary.",
    body="<p>It’s <em>very</em>&nbsp;good.</p><p>The end.</p><hr><p>Trailer</p>",
    widget=None,
):
    """Render the content element of a review. Fields passed as None are omitted."""
    tombstones_html = "".join(releases)
    if len(releases) > 1 if widget is None else widget:
        tombstones_html = element(
            "div", "multi-tombstone-widget", entries("review-tombstones", releases)
        )
    bylines = authors and [
        element("a", "authors-detail__display-name", name) + "<i>Editor</i>"
        for name in authors
    ]
    parts = [
        entries("artist-list", artists),
        tombstones_html,
        entries("authors-detail", bylines),
        entries("genre-list", genres),
        "" if date is None else f'<time class="pub-date" datetime="{date}">then</time>',
        element("div", "review-detail__abstract", abstract),
        element(
            "div",
            "review-body",
            element("div", "review-detail__text", element("div", "contents", body)),
        ),
    ]
    return f'<div id="site-content">{"".join(parts)}</div>'


def wrap_in_page(content):
    """Wrap content in a full HTML page with similar-looking markup that the parser must ignore."""
    decoys = (
        '<ul class="artist-list"><li>Trending</li></ul><!-- <div id="site-content"> -->'
    )
    script = """<script>shell = '<div id="site-content"></div>'</script>"""
    return f'<html><head>{script}</head><body><a href="#site-content">Skip</a>{decoys}{content}<p>©</p></body></html>'


def listing_page(urls, is_last=False):
    links = "".join(f'<a class="card review__link" href="{url}">x</a>' for url in urls)
    return wrap_in_page(
        f'<div id="site-content">{links}{element("div", "end-infinite", "" if is_last else None)}</div>'
    )
