"""Handwritten HTML pages that mimic many kinds of site. All sites and texts are fictional.

Main-content blocks are delimited by « and ». @1 to @9 are placeholders for generated paragraphs.
"""

import re

from tests.llm.corpus import generate_text

_MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About</a></ul>'

# Articles with content that could be mistaken for boilerplate.
MISLEADING_PAGES = {
    "related work": """<article><h1>«A study»</h1><p>«@1»<h2>«Related work»</h2><p>«@2»
        <h2>«Method»</h2><p>«@3»<p>«@4»</article>""",
    "discussion": """<article><h1>«A trial»</h1><p>«@1»<h2>«Discussion»</h2><p>«@2»
        <h2>«Conclusion»</h2><p>«@3»</article><h2>Discussion</h2>
        <div><div><b>kim</b></div><p>@8</div><div><div><b>lou</b></div><p>@9</div>""",
    "section names": """<nav>MENU</nav><article><h1>«A remedy»</h1><p>«@1»
        <section id="side-effects"><h2>«Risks»</h2><p>«@2»</section>
        <section id="legal-status"><p>«@3»</section></article><footer>@1</footer>""",
    "author class": """<h1>«My garden»</h1><article class="post author-jane"><p>«@1»<p>«@2»
        </article><div class="author">Jane writes about plants.</div>""",
    "list items": """<article><h1>«Oat biscuits»</h1><p>«@1»<ul><li>«12 cookies»<li>«2 eggs»
        <li>«Share with friends»</ul><p>«@2»</article>""",
    "comments as a topic": """<main><h1>«Syntax»</h1><p>«@1»<h2 id="comments">«Comments»</h2>
        <p>«@2»<pre>«# like this»</pre><h2 id="strings">«Strings»</h2><p>«@3»
        <section id="comments"><h2>Comments</h2><div><p>@7</div><div><p>@8</div></section>
        </main>""",
    "comment in a listing": """<article><h1>«Variables»</h1><p>«@2»<pre><code><div class="line">
        <span class="token comment">«// set x»</span></div></code></pre><p>«@3»</article>""",
    "rows of a data table": """<nav>MENU</nav><article><h1>«Ages»</h1><p>«@2»<table>
        <tr class="header"><th>«Name»<th>«Age»<tr class="odd"><td>«Ann»<td>«4»
        <tr class="footer"><td>«Total»<td>«4»</table><p>«@3»</article>
        <table><tr class="footer"><td>@1</table>""",
    "source of a quotation": """<article><h1>«Sayings»</h1><p>«@2»<blockquote><p>«@1»
        <footer>«An old sailor»</footer></blockquote><p>«@3»<footer>Filed under sea</footer>
        </article>""",
    "target of a link": """<article><h1>«The island»</h1><p>«@2»<h2 id="nav">«Getting around»</h2>
        <p>«@3»</article>""",
    "other attributes": """<article><h1>«Notes»</h1><p data-id="ad-12">«@2»
        <p title="class=footer display: none">«@3»<div hidden class="x"><p>@1</div>
        <section hidden="until-found"><h2>«More»</h2><p>«@4»</section></article>""",
    "style names": """<article><h1>«Screens»</h1><p>«@1»<p class="hidden-xs">«@2»
        <p class="hidden md:block">«@3»<p class="bottom-0 print:hidden">«@4»<p class="hidden">@5
        </article>""",
}

SITE_TEMPLATES = {
    "blog with threaded comments": """<div id="page" class="site"><header id="masthead">
        <p class="site-title"><a href="/">Hill Notes</a></p><nav>MENU</nav></header>
        <div id="content" class="site-content"><main id="primary">
        <article class="post-12 post type-post status-publish hentry category-social">
        <header class="entry-header"><h1 class="entry-title">«Walking the ridge»</h1>
        <div class="entry-meta">Posted on <a href="/d">3 May</a></div></header>
        <div class="entry-content"><p>«@4»<h2>«The way down»</h2><p>«@2»</div>
        <footer class="entry-footer">Filed under <a href="/w">walks</a></footer></article>
        <div id="comments" class="comments-area"><h2>2 thoughts on “Walking the ridge”</h2>
        <ol class="comment-list"><li><article class="comment-body"><p>@9</article></ol></div></main>
        <aside id="secondary"><section class="widget">MENU</section></aside></div></div>""",
    "newsletter post": """<header class="gh-head">MENU</header><main><article class="article post">
        <header class="article-header"><h1>«Slow mail»</h1><p class="article-excerpt">«@1»
        <section class="article-byline"><h4><a href="/r">Robin</a></h4></section></header>
        <section class="gh-content"><p>«@5»<blockquote>«@1»</blockquote><p>«@3»</section></article>
        </main><section class="footer-cta"><h2>Sign up for more like this.</h2></section>""",
    "encyclopaedia": """<div id="mw-navigation"><h2>Navigation menu</h2>MENU</div>
        <div id="content" role="main"><h1>«Marsh willow»</h1><div id="bodyContent">
        <div class="parser-output"><p>«@3»<div id="toc" role="navigation">MENU</div>
        <h2><span id="Social_history">«Social history»</span></h2><p>«@4»
        <h2><span id="Legal">«Legal»</span></h2><p>«@2»</div></div></div>
        <div id="footer"><ul><li>This page was last edited on 2 June.</ul></div>""",
    "generated manual": """<div class="related" role="navigation"><h3>Navigation</h3>MENU</div>
        <div class="document"><div class="body" role="main"><section id="sessions">
        <h1>«Sessions»</h1><p>«@2»<section id="cookies"><h2>«Cookies»</h2><p>«@3»
        <div class="highlight-python"><div class="highlight"><pre>«jar.clear()»</pre></div></div>
        </section><section id="login-form"><h2>«Login form»</h2><p>«@1»</section></section></div>
        <div class="sidebar">MENU</div></div><div class="footer">©2020, the authors.</div>""",
    "documentation app": """<nav class="navbar">MENU</nav><div class="main-wrapper">
        <aside>MENU</aside><main><article><nav class="breadcrumbs">MENU</nav><div class="markdown">
        <header><h1>«Install»</h1></header><p>«@2»<ol><li>«Fetch it.»<li>«Run it.»</ol>
        <div class="admonition note"><p>«@1»</div></div>
        <footer><a href="/e">Edit this page</a></footer></article></main></div>""",
    "newspaper": """<div class="cookie-banner">We value your privacy. <a href="/o">OK</a></div>
        <header>MENU</header><main><article><h1>«Bridge reopens»</h1><p class="standfirst">«@1»
        <div class="byline">By A. Writer</div><figure><img><figcaption>«The bridge at dawn»</figure>
        <div class="article-body"><p>«@3»<div class="ad-slot">Advertisement</div><p>«@4»
        <aside><h3>Read more</h3>MENU</aside><p>«@2»</div></article>
        <section class="most-popular"><h2>Most read</h2>MENU</section></main><footer>@1</footer>""",
    "wire story": """<div class="topbar">MENU</div><div class="story"><h1>«Rain due»</h1><p>«@2»
        <p>ADVERTISEMENT<p>«@3»<p>«“It will be wet,” a spokesperson said.»</div>
        <div class="legal">Copyright 2021 Made-up Wire. All rights reserved.</div>""",
    "journal paper": """<header>MENU</header><article><h1>«Moss growth»</h1>
        <section id="abstract"><h2>«Abstract»</h2><p>«@2»</section>
        <section id="results"><h2>«Results»</h2><p>«@6»<table><tr><th>«Site»<th>«Share»
        <tr><td>«North»<td>«12%»</table></section>
        <section id="discussion"><h2>«Discussion»</h2><p>«@4»<p>«@3»</section></article>
        <footer>MENU</footer>""",
    "recipe": """<nav>MENU</nav><main><article class="recipe"><h1>«Ginger cookies»</h1><p>«@2»
        <div class="share-buttons"><a href="/p">Pin</a> <a href="/m">Mail</a></div>
        <div class="ingredients"><h2>«Ingredients»</h2><ul><li>«200 g flour»<li>«1 egg»</ul></div>
        <div class="steps"><h2>«Steps»</h2><ol><li>«@1»<li>«Let the cookies cool.»</ol></div>
        </article><section><h2>14 Comments</h2><div><b>Sam</b><p>@5</div></section></main>""",
    "static site": """<header class="site-header"><a href="/">notes</a>MENU</header>
        <main class="page-content"><div class="wrapper"><article class="post h-entry">
        <header class="post-header"><h1>«On knots»</h1><p class="post-meta">Mar 4, 2019</header>
        <div class="post-content e-content"><p>«@3»<p>«@1»</div></article></div></main>
        <footer class="site-footer"><p>@1</footer>""",
    "utility classes": """<div class="flex border-bottom"><a href="/">Lamp</a>MENU</div>
        <div class="mx-auto overflow-hidden"><h1 class="text-3xl">«Why lamps hum»</h1>
        <div class="prose"><p>«@4»<h2>«Ballasts»</h2><p>«@3»</div></div>
        <div class="text-sm text-center">© 2022 Lamp</div>""",
    "grid framework": """<nav class="navbar navbar-light">MENU</nav><div class="container">
        <div class="row"><div class="col-md-8"><h1>«Club news»</h1><p class="lead">«@1»<p>«@4»<hr>
        <div class="card"><h5>Leave a Comment:</h5><form><button>Send</button></form></div></div>
        <div class="col-md-4"><div class="card"><h5>Categories</h5>MENU</div></div></div></div>
        <footer class="py-5"><p>Copyright © The Club</footer>""",
    "table layout": """<table width="100%"><tr><td colspan="2"><font size="6">Rail Pages</font>
        <tr><td valign="top"><a href="/">Home</a><br><a href="/l">Links</a><td>
        <h2>«The branch line»</h2><p>«@5»<p>«@3»</table><hr><center>Copyright 1999</center>""",
    "bare essay": """<h1>«Of doors»</h1><p>«@5»<p>«Why?»<blockquote>«@1»</blockquote><p>«@4»<hr>
        <address>Written by N. N.</address>""",
    "hosted blog": """<div class="header-outer"><h1 class="title"><a href="/">Tides</a></h1></div>
        <div class="main-outer"><div class="post hentry"><h3 class="post-title">«Low water»</h3>
        <div class="post-body entry-content">«@4»<br><br>«@3»</div>
        <div class="post-footer">Posted by Lou at <a href="/t">9:00</a></div></div>
        <div class="comments"><h4>3 comments:</h4><dl><dt>Kim said<dd><p>@6</dl></div></div>
        <div class="sidebar section"><h2>Archive</h2>MENU</div>""",
    "content system": """<div id="header">MENU</div><div id="main"><div class="region-content">
        <h1 class="page-title">«Opening hours»</h1><div class="node node-page">
        <div class="field field-name-body"><div class="field-item even"><p>«@2»<ul>
        <li>«Monday: closed»<li>«Tuesday: 9 to 5»</ul><p>«@1»</div></div></div></div>
        <div class="region-sidebar-first"><h2>User login</h2><form>Name</form></div></div>""",
    "government guide": """<div id="global-cookie-message"><p>This site uses cookies.</div>
        <header role="banner">MENU</header><div class="breadcrumbs">MENU</div><main role="main">
        <h1>«Renew a permit»</h1><div class="guide"><p>«@2»<h2 id="sign-in">«Sign in»</h2><p>«@1»
        <h2 id="legal-notice">«Legal notice»</h2><p>«@3»</div>
        <div class="related-navigation"><h2>Related content</h2>MENU</div></main>""",
    "privacy page": """<header>MENU</header><main><h1>«Privacy policy»</h1><p>«@2»<h2>«Cookies»</h2>
        <p>«We use cookies to keep you signed in.»<h2>«Copyright»</h2><p>«@1»</main>
        <footer><a href="/p">Privacy</a></footer>""",
    "question list": """<nav>MENU</nav><main><h1>«Questions»</h1><dl><dt>«Can I return it?»<dd>«@1»
        <dt>«How do I log in?»<dd>«@2»</dl></main><div id="newsletter"><p>@1</div>""",
    "interview": """<div id="menu">MENU</div><article><h1>«Ten minutes with a baker»</h1><p>«@2»
        <p><b>«When do you start?»</b><p>«At three.»<p><b>«Why?»</b><p>«@1»
        <div class="newsletter-signup"><h3>Like this?</h3><p>Get it every week.</div></article>""",
    "release notes": """<header>MENU</header><div id="content"><h1>«Version 2.1»</h1>
        <h2>«Added»</h2><ul><li>«A sidebar for search»<li>«Share links»</ul>
        <h2>«Fixed»</h2><ul><li>«@1»<li>«A crash on log in»</ul></div>
        <div id="footer">Built with care.</div>""",
    "hashed class names": """<div class="a1x"><div class="q9">MENU</div></div><article>
        <div class="k2"><section><div class="z7 m4"><h1 class="t0">«Small tools»</h1>
        <p class="p5">«@4»<p class="p5">«@2»</div></section></div></article>
        <div class="r3"><h2>More from this writer</h2><div><h3><a href="/x">Big tools</a></h3>
        <p>@1</div></div>""",
    "paragraphs in boxes": """<header>MENU</header><main><article><header><h1>«Harbour works»</h1>
        </header><div data-block="text"><p>«@2»</div><div data-block="text"><p>«@3»</div>
        <div data-block="subheading"><h2>«What next»</h2></div><div data-block="text"><p>«@1»</div>
        <section><h2>Related topics</h2>MENU</section></article></main>""",
    "page builder": """<div class="site-header">MENU</div><div class="entry-content">
        <div class="builder-row"><div class="builder-column"><h1>«Our story»</h1><p>«@3»</div></div>
        <div class="builder-row"><div class="builder-column"><h2>«Today»</h2><p>«@2»</div></div>
        </div><div class="site-footer"><p>@1</div>""",
    "review": """<nav>MENU</nav><article itemscope><h1>«Kettle review»</h1><p>«@4»
        <div class="verdict"><h3>«Pros»</h3><ul><li>«Quick»<li>«Quiet»</ul></div><p>«@2»
        <div class="author-bio"><h4>About the author</h4><p>@1</div></article>
        <div id="disqus_thread"></div>""",
    "short post, long comments": """<div class="a">MENU</div><div class="b"><h2>«Open thread»</h2>
        <p>«@2»</div><div class="c"><h3>41 Responses</h3><div class="d"><b>ann</b><p>@9<p>@8</div>
        <div class="d"><b>bo</b><p>@7</div></div>""",
    "poem": """<header><h1><a href="/">Verse</a></h1></header><article><h2>«Snow»</h2>
        <p>«Soft on the roof»<p>«soft on the lane»<p>«and gone»</article><aside><p>@3</aside>""",
    "reading list": """<nav>MENU</nav><article><h1>«What I read»</h1><p>«@3»<h2>«References»</h2>
        <ol><li><a href="/1">«A history of salt»</a><li><a href="/2">«Maps of the moon»</a></ol>
        </article><footer>MENU</footer>""",
    "press release": """<div id="top-nav">MENU</div><div id="wrapper"><div id="left-column">MENU
        </div><div id="center"><h1>«New plant opens»</h1><p>«@4»<p>«@3»<p>«@2»</div>
        <div id="right-column"><h3>Contact</h3><p>Press office, open daily</div></div>
        <div id="bottom">Terms of use</div>""",
    "tutorial with code": """<header>MENU</header><main><article><h1>«Parsing forms»</h1><p>«@2»
        <pre><code>«form = parse(body)»</code></pre><p>«Then:»<div class="code-block">
        <pre>«print(form)»</pre></div><h2 id="search">«Search»</h2><p>«@1»
        <nav class="post-nav"><a href="/p">Previous</a></nav></article></main>""",
    "charity report": """<div class="masthead">MENU</div><div class="content"><h1>«Our year»</h1>
        <div class="social-impact"><h2>«Social impact»</h2><p>«@4»</div>
        <div class="finances"><h2>«Finances»</h2><p>«@3»</div>
        <div class="social-links"><a href="/f">Follow us</a></div></div>""",
    "live report": """<header>MENU</header><main><h1>«Storm: as it happened»</h1>
        <article><h2>«Ferries stop»</h2><p>«@2»</article><article><h2>«Roads shut»</h2><p>«@3»
        </article></main><aside>MENU</aside>""",
}


def page_and_text(marked: str) -> tuple[str, str]:
    """Render an annotated page template and return its HTML and expected main text."""
    rendered = re.sub(
        r"@(\d)", lambda match: generate_text(int(match[1]), 20 * int(match[1])), marked
    )
    html = re.sub("[«»]", "", rendered.replace("MENU", _MENU_HTML))
    return html, "\n\n".join(re.findall("«(.*?)»", rendered))
