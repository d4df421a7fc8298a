"""Held-out sentences used to evaluate the PII classifier, never to train it.

All names, numbers and keys are fictional. The expected span, if any, is delimited by « and ».
"""

HELD_OUT_SENTENCES = {
    "person": [
        "The keys are with «Sarah Kowalski» until Monday.",
        "«Priya Venkataraman» will chair the meeting.",
        "Please forward the file to «Dagny Halvorsen» tonight.",
        "Yesterday «Chidi Okafor» said that the roof leaks.",
        "A photograph by «Yevgenia Tarasenko» hangs in the hall.",
        "My neighbour «Tariq Mahmood» feeds the cat.",
        "We are waiting for «Siobhan O'Rourke» to reply.",
        "The award went to «Maarten van Dijk» this year.",
        "Is «Łukasz Wiśniewski» on the list?",
        "«Thaddeus R. Quill» owns the shop.",
        "Nobody had seen «Noor Khan» since noon.",
        "Judge «Amara Diallo» adjourned the case.",
        "«Keoni Kahale», who runs the café, was away.",
        "The parcel is for «Oyelaran Bankole» upstairs.",
        "I sat next to «Zsofia Nagy» on the train.",
        "Dear «Ilse Vandenberg», your table is ready.",
        "It was «Haruto Nishimura» that found the error.",
        "Ms. «Adeyemi» teaches the third grade.",
        "She thanked «Bao Trinh» for the lift.",
        "«Radu Ionescu» scored twice.",
    ],
    "local_phone": [
        "You can reach the desk on «(415) 555-0132» all day.",
        "Mobile: «0171 555 0199»",
        "Ring «212.555.0177» and ask for the manager.",
        "Her number is «020 7946 0958».",
    ],
    "national_id": [
        "Taxpayer number «512-44-1093» was flagged.",
        "We have «401-23-7781» on file.",
    ],
    "birth_date": [
        "DOB: «04/07/1988»",
        "Date of birth «1979-11-30»",
        "She was born «2.5.1961».",
    ],
    "secret": [
        "export API_KEY=«9fQ2xL7mZr41Tb»",
        "My password: «tr0ub4dor&3x»",
        "Authorization: Bearer «c0ffee12ab34cd56ef78ab90cd12»",
    ],
    "address": [
        "Send it to «48 Alder Grove Road» please.",
        "The flat at «7 Kiln Lane» is empty.",
    ],
    "account": ["Transfer the rent to «DE89 3704 0044 0532 0130 00» monthly."],
    "masked_email": ["Questions go to «lou (at) post (dot) test» as usual."],
    None: [
        "They flew from Buenos Aires to Cape Town.",
        "We run Apache Spark on Red Hat Linux.",
        "The Royal Albert Hall was full.",
        "She studied in San Francisco for a year.",
        "Read the chapter Getting Started first.",
        "It was published by Harbour Light Publications.",
        "The United Nations said nothing.",
        "Turn left at Victoria Station.",
        "He bought a Harley Davidson last spring.",
        "Happy New Year to all.",
        "The report is due on 2031-06-01.",
        "Serial 4471-2290-1187 is on the back.",
        "The checksum is 9e107d9d372bb6826bd81d3542a419d6.",
        "Note: everything closes early.",
        "About 40 Green Party members came.",
        "General Motors agreed to the terms.",
    ],
}
