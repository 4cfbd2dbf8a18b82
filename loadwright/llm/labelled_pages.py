"""Small labelled pages for the content model, made up in the layouts that sites commonly use.

`keep="1"` marks an element as main text and `keep="0"` as anything else; both hold for
what is inside, until an inner mark.  The attribute is a label, never a feature.
"""

PAGES = (
    """<body keep="0"><header class="site-header"><h1>Daily Bridge</h1><p>News for builders</p></header><nav><ul><li><a href="/">Home</a></li>
    <li><a href="/news">News</a></li><li><a href="/contact">Contact</a></li></ul></nav><article keep="1"><h1>A new bridge opens</h1><p>The bridge over the
    northern canal opened on Monday after four years of work.</p><p>It carries <a href="/trams">trams</a>, bicycles and people, but no cars at all.</p><p>Short.</p>
    <aside keep="0" class="related"><h3>Related</h3><ul><li><a href="/a">Old bridges</a></li></ul></aside><blockquote><p>We waited long for this day.</p></blockquote></article>
    <footer><p>&copy; Daily Bridge. All rights reserved.</p></footer></body>""",
    """<body keep="0"><div id="cookie-notice" class="notice"><p>We use cookies to improve your visit.</p><button>Accept</button></div><div class="menu"><a href="/1">Start</a>
    <a href="/2">Shop</a></div><div class="container"><div class="content post-body" keep="1"><h2>How to prune roses</h2><p>Cut above an outward bud, at a slant, when frost is over.</p>
    <ul><li>Use sharp and clean blades for every cut.</li><li>Take out dead wood first.</li></ul><p>Water well in the first week after that.</p></div>
    <div class="sidebar widget"><h3>Popular</h3><p><a href="/x">Ten easy plants</a></p><p>Follow us every day</p></div></div>
    <div class="comments" id="comments"><h3>3 comments</h3><div class="comment"><p>I tried this last spring and it worked very well for me, thank you!</p></div>
    <div class="comment reply"><p>Mine died, sadly, although I did all of it.</p></div></div><div class="footer"><p>Imprint</p></div></body>""",
    """<body keep="0"><div class="ad banner"><p>Buy two, get one free at the great summer sale of garden chairs.</p></div><main keep="1"><section><h1>Minutes of the council</h1>
    <p>The council met on Tuesday and spoke about the school roof for two hours.</p><table><tr><td>Votes for</td><td>12</td></tr><tr><td>Votes against</td><td>3</td></tr></table></section>
    <section><h2>Next steps</h2><p>Work begins in May.</p><pre>Budget: 40000</pre></section></main><div class="advert sponsored"><p>Sponsored: a loan that suits you, today and without papers.</p></div>
    <form class="newsletter subscribe"><p>Get our letter every week</p><label>Mail</label><input name="m"></form><footer class="site-footer"><ul><li><a href="/i">Imprint</a></li></ul></footer></body>""",
    """<body keep="0"><nav class="breadcrumbs"><a href="/">Home</a> <a href="/c">Cats</a></nav><article class="entry" keep="1"><header><h1>Why cats purr</h1></header><p>Cats purr when they
    are content, and at times when they are in pain.</p><figure><img src="c.png"><figcaption>A cat at rest.</figcaption></figure><h2>The throat</h2><p>Muscles of the throat open and close the airway.</p>
    <div class="ad" keep="0"><p>Cat food at half price, only this week in our shop.</p></div><p>Nobody knows all of it yet.</p><form keep="0"><p>Rate this text</p><select><option>Good</option></select></form></article>
    <section class="comments" id="discussion"><h2>Comments</h2><article class="comment"><p>My cat purrs when I open a tin of fish in the kitchen.</p></article><form><textarea></textarea><p>Write a comment</p></form></section>
    <aside class="sidebar"><h3>More</h3><ul><li><a href="/d">Dogs</a></li></ul></aside><footer>Cats &amp; Co &middot; Terms</footer></body>""",
    """<body keep="0"><div id="header"><p>The River Times</p></div><div id="nav" class="navigation"><ul><li><a href="/w">Weather</a></li><li><a href="/s">Sport</a></li></ul></div>
    <div id="main" class="article-body text" keep="1"><h1>Rain all week</h1><div><p>It will rain from Monday to Friday, most of all in the hills near the coast.</p></div><p>Sunday may be dry.</p><ol><li>Take a coat.</li></ol></div>
    <div class="promo"><p>Subscribe now and read the first month for nothing.</p></div><div class="share social"><a href="/t">Share</a><p>Tell your friends</p></div>
    <div role="alert" class="alert notice"><p>This site will be closed for repairs tonight.</p></div><div id="footer"><p>Contact the editors by mail.</p></div></body>""",
    """<body keep="0"><div class="ad">A short line about shoes that you may like.</div><article keep="1"><h1>Tides</h1><p>The moon pulls at the sea.</p><p>Twice a day the water comes and goes on most coasts of the world, more so in narrow bays.</p></article>
    <footer>&copy; tides.example &middot; a line of small print that says little.</footer></body>""",
)
