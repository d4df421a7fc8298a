"""Lowercase word lists used to normalise licence texts."""

# Spellings that the SPDX matching guidelines treat as equivalent, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# The (before, after) phrases around a licence's placeholder for the copyright holder's name.
HOLDER_DELIMITERS = (
    ("neither the name of", "nor"),
    ("software is provided by", "as is"),
    ("in no event shall", "be liable"),
    ("as is and", "disclaims all"),
)

# Words after "copyright" that indicate ordinary prose rather than a copyright statement.
PROSE_AFTER_COPYRIGHT = tuple("""
    and are as disclaimer for holder holders if in interest is law laws licence license line notice
    notices of on or owner owners permission statement statements to
    """.split())
# Abbreviations whose trailing full stop does not terminate a holder's name.
ABBREVIATIONS = ("al", "co", "corp", "dr", "inc", "jr", "llc", "ltd", "prof", "st")
# Words that start a licence, notice or condition. Matching of a holder's name stops at these.
LICENCE_OPENING_WORDS = (
    *"""
    apache available bsd distributed everyone isc licenced licensed may mit must no not permission
    published redistribution redistributions released spdx these this use you
    """.split(),
    *("all rights", "the above", "the contents", "the mit", "the software"),
)
