"""Stop words, whose frequency distinguishes prose from lists, menus and keyword spam."""

# Common English, German, French and Spanish stop words, in that order.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more not of on or our she so than that the their there they this to was we were when which who will with
    would you

    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in
    ist mit nach nicht noch oder sich sie sind um und von war werden wie wir wird zu zum zur

    à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus pour que
    qui sa se ses son sont sur un une vous

    a al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se sin sobre su sus
    un una y
    """.split())
