"""A small bibliography written for the tests (all names and titles made up)."""

GOLDEN_XML = """<?xml version="1.0" encoding="ISO-8859-1"?>
<!DOCTYPE bibliography SYSTEM "bibliography.dtd">
<bibliography>
<article key="j1"><author>Ann</author><author>Bob</author><author>Ann</author><title>Plain.</title><journal>J1</journal><year>1999</year></article>
<article key="j2"><author>Ann</author><author>Eve</author><title>On <i>k</i>-means.</title><journal>J1</journal><year>2000</year></article>
<article key="j3"><author>Eve</author><author>Fay</author><title> Padded </title><journal>J2</journal></article>
<article key="j4"><author>Fay</author><title><i>Early</i> work.</title><journal>J2</journal><booktitle>X</booktitle><year>1949</year></article>
<article key="j5"><editor>Zed</editor><title></title><year>2005</year></article>
<article mdate="2015-01-01" key="j6"><author>M&uuml;ller</author><title>R &amp; D.</title><journal>J1</journal><year>2010</year></article>
<proceedings key="p1"><editor>Zed</editor><title>Skipped.</title><booktitle>VLDB</booktitle><year>1999</year></proceedings>
<inproceedings key="c1"><author>Ann</author><author>Bob</author><title>C1</title><booktitle>VLDB</booktitle><year>1999</year></inproceedings>
<inproceedings key="c2"><author>Ann</author><author>Cat</author><title>C2</title><booktitle>SIGMOD Conference</booktitle><year>2000</year></inproceedings>
<inproceedings key="c3"><author>Ann</author><author>Dan</author><title>C3</title><booktitle>STOC</booktitle><year>2003</year></inproceedings>
<inproceedings key="c4"><author>Cat</author><title>C4</title><booktitle>ICML</booktitle><year>2004</year></inproceedings>
<inproceedings key="c5"><author>Cat</author><author>Dan</author><title>C5</title><booktitle>PLDI</booktitle><year>2005</year></inproceedings>
<inproceedings key="c6"><author>Bob</author><author>Gus</author><title>C6</title><booktitle>vldb</booktitle><year>2011</year></inproceedings>
<inproceedings key="c7"><title>C7</title><booktitle>ICDE</booktitle><year>2012</year></inproceedings>
<inproceedings key="c8"><author>Hal</author><title>C8</title><booktitle>PODS</booktitle><year>1985</year></inproceedings>
<inproceedings key="c9"><author>Gus</author><title>C9</title><year>2013</year></inproceedings>
<inproceedings key="c10"><title>C10</title><booktitle>SODA</booktitle><year>2014</year></inproceedings>
<www key="w1"><author>Ann</author><title>Skipped.</title></www>
</bibliography>"""

# The research-area taxonomy: four venues for each known area.
TAXONOMY = [
    ("SIGMOD Conference", "Database"), ("VLDB", "Database"), ("ICDE", "Database"), ("PODS", "Database"),
    ("STOC", "Theory"), ("FOCS", "Theory"), ("SODA", "Theory"), ("ICALP", "Theory"),
    ("SIGCOMM", "Systems"), ("ISCA", "Systems"), ("HPCA", "Systems"), ("PLDI", "Systems"),
    ("ICML", "ML-AI"), ("NIPS", "ML-AI"), ("AAAI", "ML-AI"), ("IJCAI", "ML-AI"),
]


def lines_of(xml: str, file_name: str = "golden.xml"):
    return [(file_name, i + 1, t) for i, t in enumerate(xml.split("\n"))]
