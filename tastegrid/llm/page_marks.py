"""Tag and attribute tokens that identify the content and boilerplate regions of a web page."""

import re

# Tag names and class, id and role tokens that mark main content or the surrounding boilerplate.
CONTENT_MARKERS = frozenset("article content entry main post story".split())
BOILERPLATE_MARKERS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "disqus foot footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination paywall popup promo recommended related replies reply respond search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
NAMING_ATTRIBUTES = "class", "id", "itemprop", "role"
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `tag-social` and `has-sidebar` describe an element's topic or context, not its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*"
)


def name_tokens(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    """Return lowercase tokens from an element's naming attributes and, for custom elements, its tag name."""
    names = [attributes.get(name) for name in NAMING_ATTRIBUTES] + [tag] * ("-" in tag)
    return frozenset(
        map(
            str.lower,
            NAME_PART.findall(
                MODIFIER_CLASS_PATTERN.sub("", " ".join(filter(None, names)))
            ),
        )
    )
