"""Synthetic held-out sites for evaluating extraction. Their layouts and CSS class tokens must stay out of training."""

from random import Random

ARTICLE_CLASSES = """post tag-legal|article long-form|post category-social-media|entry topic-cookie-recipes
    |hentry type-post tag-search-engines|story section-top-news|node node--promoted|c-feature js-share-target
    |kolumne|post-42 format-standard category-feedback|blog-post series-side-projects""".split(
    "|"
)

LAYOUTS = [
    """<div id=outer><div class=masthead-inner><a>{name}</a></div><ul class=primary-nav>{items}</ul>
    <article class="{own}">{story}</article><div id=disqus_comments>{remarks}</div>
    <p class=copyright>{name}</p></div>""",
    """<header class=site-header><p>{name}</p><nav>{links}</nav></header><div class=columns><main id=primary>
    <article class="{own}">{story}<footer class=entry-meta>{links}</footer></article><div class=comments-area>{remarks}
    </div></main><aside class=widget-area><section><h2>{name}</h2>{links}</section></aside></div>
    <footer>{name}</footer>""",
    """<div class=cookie-bar><p>{blurb}</p><button>OK</button></div><div class=navbar-fixed>{links}</div>
    <div class="container-fluid"><div class="col-md-8"><div class="{own}">{story}</div></div>
    <div class="col-md-4 sidebar-right"><p>{blurb}</p>{links}</div></div><div class=page-footer>{links}</div>""",
    """<nav class=crumbs>{links}</nav><section class="{own}">{story}</section>
    <section class=related-stories><h3>{name}</h3>{links}</section><form class=signup><p>{blurb}</p></form>""",
    """<div id=root><div><div><header>{links}</header><main><div class="mx-auto px-4"><article class="{own}">
    <div class="prose max-w-none">{story}</div></article></div></main>
    <footer><p>{blurb}</p></footer></div></div></div>""",
    """<center><table width=800><tr><td class=menu>{links}</td><td class="{own}">{story}</td></tr></table>
    <p class=footer>{name}</p></center>""",
    """<aside class=promo-strip>{blurb}</aside><main class="{own}">{story}<aside class=newsletter-box><p>{blurb}</p>
    </aside></main><section class=reader-responses><h2>{name}</h2>{remarks}</section><footer>{links}</footer>""",
    """<div class=hd>{links}</div><div class=bd><div class="{own}">{story}</div>
    <ol class=comment-thread>{remarks}</ol></div><div class=ft>{links}</div>""",
]


def generate_unseen_pages(paragraphs: list[str]) -> list[tuple[str, str]]:
    """Return an (HTML, main text) pair for every combination of layout and article class."""
    rng, pages = Random(7), []

    def sample_excerpt(max_words: int) -> str:
        return " ".join(rng.choice(paragraphs).split()[:max_words])

    for layout in LAYOUTS:
        for article_class in ARTICLE_CLASSES:
            title, *body = sample_excerpt(6), *rng.sample(paragraphs, rng.randint(2, 7))
            items = "".join(
                f"<li><a href=/>{sample_excerpt(2)}</a></li>" for _ in range(4)
            )
            page = layout.format(
                own=article_class,
                story=f"<h1>{title}</h1>"
                + "".join(f"<p>{paragraph}</p>" for paragraph in body),
                name=sample_excerpt(3),
                blurb=sample_excerpt(18),
                items=items,
                links=f"<ul>{items}</ul>",
                remarks="".join(
                    f"<div><b>{sample_excerpt(1)}</b><p>{sample_excerpt(40)}</p></div>"
                    for _ in range(3)
                ),
            )
            pages.append((page, "\n\n".join([title, *body])))
    return pages
