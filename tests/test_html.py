"""Fields of pages whose elements hold further elements."""

from salesdeck.functions.html import element_text, elements_html

# Made up for the test: tags of the same name lie inside the marked ones.
PAGE = """<html><body>
<span id="productTitle"> Desk <span>big</span> Lamp <SPAN>new</SPAN> </span>
<div class="price-now"><div>$1</div>0.<b>50</b></div>
<span class="stars-alt"></span><i title="3.5 out of 5 stars" id="stars-box"></i>
<span id="rating-count"><spanner>7</spanner> ratings</span>
<div id="availability"> <p>x</p> <span> In <span>Stock</span> </span><span>other</span></div>
<a href="/r/1" data-hook="all-reviews-link">See all</a>
<div class="card" data-hook="review"><div><span data-hook="review-date">Reviewed on May 1, 2021</span></div>
<i data-hook="review-star-rating"><span>4.0 out of 5 stars</span></i>
<div data-hook="review-body"><div>good</div> and <div>cheap <div>too</div></div></div></div>
<div data-hook="review"><span data-hook="review-body">outer</span>
<div data-hook="review"><span data-hook="review-body">inner</span></div></div>
<div data-hook="review"><span data-hook="review-body">cut off</span>"""


def test_absent_and_unclosed_elements_are_empty(spark):
    pages = spark.createDataFrame([('<p id="a">text',), ('<p id="b">x</p>',), ('<p id="a"></p>',)], "body string")
    assert [r[0] for r in pages.select(element_text("body", 'id="a"')).collect()] == ["", "", ""]
    assert [r[0] for r in pages.select(elements_html("body", 'id="a"')).collect()] == [[], [], [""]]
