"""Stop words for several languages. They are frequent in prose and rare in boilerplate such as menus and labels."""

ENGLISH = """a all an and are as at be been but by for from had has have he her his if in is it its not of on or she so
that the their there they this to was we were which will with would you"""
FRENCH = """à au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous ou par pas plus pour que
qui sa se ses son sont sur un une vous"""
GERMAN = """aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es für hat im in ist mit nach
nicht oder sich sie sind und von war wie wird zu"""
SPANISH = """a al como con de del el en es esta este la las le lo los más no o para pero por que se si su sus un una y
ya"""

STOP_WORDS = frozenset(f"{ENGLISH} {FRENCH} {GERMAN} {SPANISH}".split())
