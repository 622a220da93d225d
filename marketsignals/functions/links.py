"""Browser-style URL resolution. These helpers run on scalar values inside the HTML parser."""

from __future__ import annotations

import re
from html.entities import html5

# URI components (RFC 3986, appendix B). Each group includes its delimiter so that empty components are preserved.
_URL_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)
_NAMED_REFERENCE = re.compile(r"&([A-Za-z][A-Za-z0-9]*[;=]?)")


def escape_bare_ampersands(tag: str) -> str:
    """Escape ``&`` as ``&amp;`` where the name after it is not a character reference inside an attribute.

    In attributes, a name without ``;`` is literal if ``=``, a letter or a digit follows: ``?id=1&section=2&copy=3``.
    """
    return _NAMED_REFERENCE.sub(
        lambda match: match[0] if match[1] in html5 else f"&amp;{match[1]}", tag
    )


def _remove_dot_segments(path: str) -> str:
    resolved: list[str] = []
    segments = path.split("/")
    for segment in segments:
        if segment not in (".", ".."):
            resolved.append(segment)
        elif segment == ".." and len(resolved) > path.startswith("/"):
            resolved.pop()
    return "/".join(resolved + [""] * (segments[-1] in (".", "..")))


def resolve_link(base_url: str | None, href: str | None) -> str | None:
    """Strip ``href`` and resolve it against ``base_url`` per RFC 3986. Return None if it is blank.

    Links that are already absolute or have a malformed host are only stripped.
    """
    if not (link := (href or "").strip()):
        return None
    scheme, host, path, query, fragment = _URL_PATTERN.fullmatch(link).groups("")
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base_url or ""
    ).groups("")
    is_absolute = scheme and (host or scheme.lower() != base_scheme.lower())
    if not base_url or is_absolute or ("[" in host) != ("]" in host):
        return link
    if not host and not path:
        path, query = base_path, query or base_query
    elif not host and not path.startswith("/"):
        path = (base_path[: base_path.rfind("/") + 1] or "/" * bool(base_host)) + path
    return (
        base_scheme
        + (host or base_host)
        + _remove_dot_segments(path)
        + query
        + fragment
    )
