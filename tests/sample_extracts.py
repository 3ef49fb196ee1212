"""Synthetic loan and customer CSV extracts, small enough to verify test results by hand."""

LOANS = '''\
Id,Books,Book checkout,Book Returned,Days allowed to borrow,Customer ID
101,Salt Roads ,"""05/01/2024""",12/01/2024,2 weeks,1
102,2001,"""01/02/2024""",15/02/2024,2 weeks,1
103,"Maps, Old and New","""15/02/2024""",01/03/2024,2 weeks,1
104,Tin Orchard,"""10/03/2024""",08/03/2024,1 week,2
105,Low Tide,"""31/04/2024""",06/05/2024,2 weeks,2
106,Glass Hours,""" 1/6/2024 """,12/6/2024, 10 Days ,3
106,Glass Hours II,"""01/06/2024""",01/06/2024,1 month,3
107,Paper Kites,"""01/07/2024""",,2 weeks,4
108,North Gate,"""01/08/2024""",31/08/2024,3 WEEKS,99
109,NaN,"""01/09/2024""",03/09/2024,2 weeks,NaN
110,Slow River,"""01/10/2024""","""05/10/2024""",2 weeks,5
NaN,No Key,"""01/11/2024""",02/11/2024,2 weeks,1
,,,,,
'''
CUSTOMERS = """\
Customer ID,Customer Name
1,Reader One
2,Reader Two
3,Reader Three
4,NaN
NaN,NaN
5,Reader Five
5,Reader Five B
6,Reader Six
"""
