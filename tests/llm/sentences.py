"""Handwritten sentences with PII annotated as `{kind|value}`. All values are synthetic."""

import re

SENTENCES = """
You can reach our night porter on {phone|(415) 555-0132} until six.
For the spare key, ring {phone|020 7946 0958} and ask for Pat.
Her number is {phone|312-555-0178}, but she rarely picks up.
Questions? Text {phone|646.555.0111} or drop by the front desk.
Tel: {phone|030 5550 1234} / Fax: {phone|030 5550 1235}
Mon portable : {phone|06 55 50 12 34}, merci de laisser un message.
Give me a call at {phone|5035550147} when you land.
Phone number: {phone|2125550190}
The clinic ({phone|617-555-0125}) opens at eight.
Lost dog! Reward. {phone|(907) 555-0163}
Dial {phone|555-0199} from any room.
My cell is {phone|7735550102}; my office line is {phone|773-555-0184}.
After the release, {phone|202-555-0116} was ringing all day.
Mobile {phone|07700 900123} (evenings only)
Call {phone|8085550171}, {phone|8085550172} or {phone|8085550173} to book.
Please fax the signed form to {phone|208-555-0140}.
Emergency contact: Sam, {phone|(303) 555-0155}, neighbour.
Rufen Sie uns an: Telefon {phone|089/5550123}
Employee SSN: {ssn|987-65-4322}
His social security number is {ssn|987654323}.
The form lists {ssn|987-65-4324} for the spouse.
SSN {ssn|987 65 4325} was entered twice.
Dependants' SSNs: {ssn|987654326} and {ssn|987654327}
Taxpayer ID {ssn|987654328}, filing jointly
Doe, Jane; {ssn|987-65-4329}; retired
SSN# {ssn|219099999}
Send it to {email|maria [at] example [dot] com} before noon.
I am {email|j.doe(at)example.org} on most lists.
Complaints go to {email|help at example dot net}, as always.
Press: {email|press @ example.com}
Contact {email|lee[at]mail[dot]example[dot]org} for slides.
Maintainer: {email|root AT example DOT org}
The attack came from {ip|2001:db8:85a3::8a2e:370:7334} last night.
Ping {ip|2001:db8::1f} and tell me what you see.
Blocked {ip|2001:0db8:0000:0000:0000:ff00:0042:8329} for spam.
gateway {ip|fe80::1ff:fe23:4567:890a} is unreachable
Resolvers: {ip|2001:db8::53}, {ip|2001:db8:1::53}
Wire the deposit to {iban|GB82WEST12345698765432} by Monday.
Bankverbindung: {iban|DE89 3704 0044 0532 0130 00}
Our new details are {iban|NL91ABNA0417164300}; please update them.
Virement sur {iban|FR14 2004 1010 0505 0001 3M02 606} uniquement.
Refund sent to {iban|ES91 2100 0418 4502 0005 1332}.
IBAN {iban|BE68 5390 0754 7034}
Paid with {card|4111 1111 1111 1111} 12/29 123.
Cards on file: {card|5555555555554444} {card|4012888888881881}
My Visa number is {card|4012 8888 8888 1882}, I think.
Amex {card|378282246310005} 0428
He read out the card number {card|5105-1051-0510-5101} twice.
The population rose to 8336817 by the last census.
A white cell count of 4500000 is within the range.
We sold 1250000 phones in the first quarter.
The call lasted 3600000 milliseconds.
Mobile revenue was 2300450000 last year.
Your order 112-555-0143 left the warehouse.
Invoice number 4025550143 is overdue.
Tracking: 940055501234
ISBN 978-3-16-148410-0, second edition
The timestamp 1700000000 falls in November.
Serial no. 555-12-3456 is stamped on the frame.
See pages 212-240 and 301-355.
The final score was 101-99 after overtime.
Open 09:00-17:30, closed 24.12.2026.
Upgrade from version 10.0.19045.3803 first.
The ratio is 16:9:4 at most.
Light travels 299 792 458 metres in a second.
It sold for $2 450 000 at auction.
Use std::vector or a::b in the header.
We met at noon dot on time.
Part number 4000-1234-5678-9011 replaces the old pump.
Flight BA2490 departs from gate 23.
The social security budget was 845000000 that year.
The bank reported 123456789 transactions.
Commit 4025550 fixed the leak.
Coordinates 48.858370 2.294481 mark the tower.
Lottery numbers: 04 11 23 35 42
The card game has 8065817517094387 possible deals.
Patent 7654321 expired in 2019.
MAC 00:1a:2b:3c:4d:5e belongs to the printer.
Ticket #5550123456 was closed.
Between 1990-1995 and 2001-2004 prices doubled.
""".strip().split("\n")

_ANNOTATION_PATTERN = re.compile(r"\{(\w+)\|(.*?)\}")


def plain(sentence: str) -> str:
    return _ANNOTATION_PATTERN.sub(r"\2", sentence)


def parse_annotations(sentence: str) -> list[tuple[str, int, int]]:
    """Return `(kind, start, end)` for each annotation, with offsets into `plain(sentence)`."""
    return [
        (
            match[1],
            len(plain(sentence[: match.start()])),
            len(plain(sentence[: match.end()])),
        )
        for match in _ANNOTATION_PATTERN.finditer(sentence)
    ]
