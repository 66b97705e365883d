"""Web pages written by hand for the tests, each with the lines of its article. All content is made up."""

LEAD = "The old bridge over the river Tarn was closed on Monday, after engineers found cracks in two of its piers."
NEXT = "Traffic will be led over the northern ring road until spring. The town expects delays of up to half an hour."
LAST = "A decision about a new bridge is due in March, said the mayor."
MENU = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a> <a href="/contact">Contact</a>'
FOOT = "&copy; 2026 Tarn Courier. All rights reserved."

PAGES = {
    "plain divisions": (f"<div>{MENU}</div><div><div>Bridge closed</div><div>{LEAD}</div><div>{NEXT}</div></div><div>{FOOT}</div>", ["Bridge closed", LEAD, NEXT]),
    "a heading of one word": (f"<nav>{MENU}</nav><main><h1>Closed</h1><p>{LEAD}</p><p>{NEXT}</p></main><footer>{FOOT}</footer>", ["Closed", LEAD, NEXT]),
    "a list of sources": (
        f"<nav>{MENU}</nav><article><h1>Bridge closed</h1><p>{LEAD}</p><p>{NEXT}</p><h2>Sources</h2><ul><li><a href=/a>Report of the engineers</a></li>"
        f"<li><a href=/b>Minutes of the council</a></li></ul></article><footer>{FOOT}</footer>",
        ["Bridge closed", LEAD, NEXT, "Sources", "Report of the engineers", "Minutes of the council"]),
    "a drawing": (
        f"<article><h1>Bridge closed</h1><p>{LEAD}</p><figure><svg><title>Plan</title><text>North pier</text><text>South pier</text></svg></figure><p>{NEXT}</p></article>"
        f"<footer>{FOOT}</footer>", ["Bridge closed", LEAD, "North pier South pier", NEXT]),
    "a collapsed part": (
        f'<nav>{MENU}</nav><article><h1>Bridge closed</h1><p>{LEAD}</p><div hidden="until-found"><p>{NEXT}</p></div><details><summary>And then?</summary><p>{LAST}</p></details></article>',
        ["Bridge closed", LEAD, NEXT, "And then?", LAST]),
    "names that tell nothing": (
        f'<div class="x1">{MENU}</div><div class="x2"><h1>Bridge closed</h1><p>{LEAD}</p><p>{NEXT}</p><p>{LAST}</p></div><div class="x3">{FOOT}</div>',
        ["Bridge closed", LEAD, NEXT, LAST]),
    "an advert inside": (
        f'<article><h1>Bridge closed</h1><p>{LEAD}</p><aside class="advert"><p>Buy two tyres, get two free!</p></aside><p>{NEXT}</p></article>', ["Bridge closed", LEAD, NEXT]),
    "reader comments": (
        f'<article><h1>Bridge closed</h1><p>{LEAD}</p><p>{NEXT}</p></article><section class="comments"><h3>2 comments</h3><div class="comment"><b>Jo</b><p>About time.</p></div>'
        f'<div class="comment"><b>Al</b><p>My bus is late every day now, thank you very much.</p></div></section>', ["Bridge closed", LEAD, NEXT]),
    "a cookie notice": (
        f'<div class="cookie-banner"><p>We use cookies to improve your visit. Read more in our policy.</p><button>OK</button></div><main><h1>Bridge closed</h1><p>{LEAD}</p><p>{NEXT}</p></main>',
        ["Bridge closed", LEAD, NEXT]),
    "a sidebar of teasers": (
        f'<div class="content"><h1>Bridge closed</h1><p>{LEAD}</p><p>{NEXT}</p></div><aside class="sidebar"><h3>Most read</h3><ul><li><a href=/1>Fire at the old mill</a></li>'
        f'<li><a href=/2>New pool opens</a></li><li><a href=/3>Choir seeks tenors</a></li></ul></aside>', ["Bridge closed", LEAD, NEXT]),
    "a table": (
        f"<nav>{MENU}</nav><article><h1>Bridge closed</h1><p>{LEAD}</p><table><tr><th>Road</th><th>Delay</th></tr><tr><td>North</td><td>30 min</td></tr></table><p>{NEXT}</p></article>",
        ["Bridge closed", LEAD, "Road Delay", "North 30 min", NEXT]),
    "a quotation": (f"<nav>{MENU}</nav><article><p>{LEAD}</p><blockquote>{LAST}</blockquote><p>{NEXT}</p></article><footer>{FOOT}</footer>", [LEAD, LAST, NEXT]),
    "a header of its own": (
        f'<header class="site"><a href="/">Tarn Courier</a></header><article><header><h1>Bridge closed</h1></header><p>{LEAD}</p><p>{NEXT}</p></article><footer>{FOOT}</footer>',
        ["Bridge closed", LEAD, NEXT]),
    "open paragraphs": (f"<div id=menu>{MENU}</div><div id=main><h1>Bridge closed</h1><p>{LEAD}<p>{NEXT}<p>{LAST}</div>", ["Bridge closed", LEAD, NEXT, LAST]),
    "short paragraphs": (
        f"<nav>{MENU}</nav><article><h1>Bridge closed</h1><p>Closed.</p><p>{LEAD}</p><p>Why?</p><p>{NEXT}</p></article><footer>{FOOT}</footer>",
        ["Bridge closed", "Closed.", LEAD, "Why?", NEXT]),
    "links in the text": (
        f'<nav>{MENU}</nav><article><h1>Bridge closed</h1><p>See the <a href="/r">report of the engineers</a> and the <a href="/m">minutes</a> for more.</p><p>{LEAD}</p></article>',
        ["Bridge closed", "See the report of the engineers and the minutes for more.", LEAD]),
    "a search form": (
        f'<form class="search"><label>Search the archive</label><input name=q><button>Go</button></form><main><h1>Bridge closed</h1><p>{LEAD}</p><p>{NEXT}</p></main>',
        ["Bridge closed", LEAD, NEXT]),
    "everything in a form": (
        f"<form method=post><div class=nav>{MENU}</div><div class=article><h1>Bridge closed</h1><p>{LEAD}</p><p>{NEXT}</p></div><div class=footer>{FOOT}</div></form>",
        ["Bridge closed", LEAD, NEXT]),
    "share buttons": (
        f'<article><h1>Bridge closed</h1><div class="share"><a href=/f>Share</a> <a href=/t>Post</a> <a href=/m>Mail</a></div><p>{LEAD}</p><p>{NEXT}</p></article>',
        ["Bridge closed", LEAD, NEXT]),
    "only a menu": (f"<nav>{MENU}</nav><footer>{FOOT}</footer>", []),
    "character references": (
        f"<nav>{MENU}</nav><article><h1>Caf&eacute; &amp; bridge</h1><p>{LEAD}</p><script>var x = '<p>no</p>';</script><p>{NEXT}</p></article>", ["Café & bridge", LEAD, NEXT]),
}
