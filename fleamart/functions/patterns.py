"""Word lists and regular expressions shared by the cleaning and enrichment rules.

All patterns are Java regular expressions, evaluated by Spark on the JVM.
``(?U)`` makes ``\\s`` and ``\\d`` Unicode classes, so a no-break space is white
space and full-width digits are digits. ``(?d)`` makes ``.`` stop only at a line
feed, so a carriage return counts as an ordinary character.
"""

# Body words that mark dealer and buy-back advertisements:
# dealer, buying, lowest price, highest price.
DEALER_WORDS = ("업체", "매입", "최저가", "최고가")

# Word that marks an unopened (sealed) phone.
SEALED_WORD = "미개봉"

# Defect words, in tag order: scratch, crack, burn-in, scuff, damage, dent.
DEFECT_WORDS = ("기스", "깨짐", "잔상", "흠집", "파손", "찍힘")

# Words that confirm a defect when they follow it closely: is present, exists, roughly.
DEFECT_CONFIRMATIONS = ("있", "존재", "정도")

# Largest gap, in characters, between a defect word and its confirmation.
DEFECT_GAP = 10

# Word that marks a phone sold for parts.
PARTS_WORD = "부품용"

# Spellings that introduce the extended-warranty care plan.
CARE_WORDS = ("케어", "캐어", "애케", "애캐", "애케플", "애캐플")

# Words that confirm the plan: included, until, has, applied.
CARE_CONFIRMATIONS = ("포함", "까지", "있", "적용")

# Largest gap between a care-plan word and its confirmation.
CARE_GAP = 15

# Feature tag written for a care plan.
CARE_TAG = "애플케어플러스"

# Meeting-place marker that separates a listing body from its location.
LOCATION_MARKER = "거래희망지역"

# Sold badge text on listing pages.
SOLD_BADGE = "판매완료"

# Storage sizes a listing may state, in the order they are tried at a position.
# A bare 1 means one terabyte.
STORAGE = r"(?U)(?<!\d)(64|128|256|512|1)(?!\d)"

# Battery health with a unit (percent, pro, %, per) and without one.
# Both are anchored at a line start: the leftmost match always starts there,
# and the anchor avoids quadratic scans of long lines that do not match.
BATTERY_WITH_UNIT = r"(?Udm)^.*배터리.{0,7}(\d{2,3}).{0,3}\s*(?:퍼센트|프로|%|퍼)"
BATTERY_BARE = r"(?Udm)^.*배터리.{0,7}(\d{2,3})"

# Full-width digits and their ASCII values, for reading captured numbers.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def _alternatives(words):
    return "(?:" + "|".join(words) + ")"


def defect_pattern(word: str) -> str:
    """A defect word followed within DEFECT_GAP characters (no line feed) by a confirmation."""
    return "(?d)" + word + ".{0," + str(DEFECT_GAP) + "}" + _alternatives(DEFECT_CONFIRMATIONS)


CARE = (
    "(?d)" + _alternatives(CARE_WORDS) + ".{0," + str(CARE_GAP) + "}" + _alternatives(CARE_CONFIRMATIONS)
)
