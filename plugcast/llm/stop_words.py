"""Common stop words in English, German, French and Spanish."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he her his how i if in is it not of on or she that the "
    "their there they this to was we were what when where which who why will with you",
    "de": "als auch auf aus bei das dem den der des die ein eine er es für im in ist mit nicht sich sie und von was "
    "wenn wie wir zu",
    "fr": "au aux avec ce dans de des du elle en est et il la le les ne nous par pas pour que qui se si sur un une",
    "es": "al como con de del el en es la las lo los no para por que se si su un una y",
}

STOP_WORDS = tuple(
    sorted(
        {word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)
