"""The golden edge file: eleven invoice lines with the complete expected star.

The lines are made up for the tests. Each one exercises a rule: day-part boundaries, a
doubled quote and comma, an id written as 501.0, a null customer, ISO week 52 in calendar
year 2011, a cancellation, a lower-case 'c', a non-ASCII byte, a null token as a product's
last description, a null stock code, a bad quantity, a bad date, repeated lines and a
case-sensitive country. The spaces around StockCode in the header are deliberate.
"""

from decimal import Decimal as D
import datetime as dt

EDGE_CSV = (
    "InvoiceNo, StockCode ,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    "1001,A1,RED MUG,6,12/31/2010 5:59,2.50,501,France\n"
    '1001,20,"FRAME 7"", OAK",2,12/31/2010 6:00,4.25,501.0,France\n'
    "1002,A1,RED MUG V2,4,1/2/2011 11:59,2.50,,EIRE\n"
    "C1003,A1,RED MUG V3,-2,1/3/2011 12:00,2.50,501,Japan\n"
    "c1004,100,CAFÉ TIN,1,1/3/2011 17:59,10.00,502,Greece\n"
    "1005,100,N/A,3,1/3/2011 18:00,10.00,abc,Brazil\n"
    "1006,,LOOSE ITEM,5,1/3/2011 18:00,1.00,503,USA\n"
    "1007,a1,SMALL MUG,x,1/4/2011 0:00,3.00,504,Israel\n"
    "1008,B9,GHOST,1,not a date,9.00,505,Spain\n"
    "1009,20,OAK FRAME,-1,12/31/2010 23:59,4.25,502,france\n"
    "1009,20,OAK FRAME,-1,12/31/2010 23:59,4.25,502,france\n"
).encode("iso-8859-1")

d = dt.date
DIM_DATE = [
    (1, d(2010, 12, 31), 2010, 4, 12, "December", 52, 31, "Friday"),
    (2, d(2011, 1, 2), 2011, 1, 1, "January", 52, 2, "Sunday"),
    (3, d(2011, 1, 3), 2011, 1, 1, "January", 1, 3, "Monday"),
    (4, d(2011, 1, 4), 2011, 1, 1, "January", 1, 4, "Tuesday"),
]
DIM_TIME = [
    (1, 0, 0, "Madrugada"), (2, 5, 59, "Madrugada"), (3, 6, 0, "Mañana"), (4, 11, 59, "Mañana"),
    (5, 12, 0, "Tarde"), (6, 17, 59, "Tarde"), (7, 18, 0, "Noche"), (8, 23, 59, "Noche"),
]
DIM_PRODUCT = [(1, "100", "SIN DESCRIPCIÓN"), (2, "20", "OAK FRAME"), (3, "A1", "RED MUG V3"), (4, "a1", "SMALL MUG")]
DIM_CUSTOMER = [
    (1, 0, "Desconocido", "Brazil", "América del Sur"),
    (2, 501, "Registrado", "Japan", "Asia-Pacífico"),
    (3, 502, "Registrado", "france", "Otra Región"),
    (4, 503, "Registrado", "USA", "América del Norte"),
    (5, 504, "Registrado", "Israel", "Medio Oriente"),
]
FACT_SALES = [
    (1, "1001", 1, 2, 3, 2, D("6"), D("2.50"), D("15.00"), 0),
    (2, "1001", 1, 3, 2, 2, D("2"), D("4.25"), D("8.50"), 0),
    (3, "1002", 2, 4, 3, 1, D("4"), D("2.50"), D("10.00"), 0),
    (4, "C1003", 3, 5, 3, 2, D("-2"), D("2.50"), D("-5.00"), 1),
    (5, "c1004", 3, 6, 1, 3, D("1"), D("10.00"), D("10.00"), 0),
    (6, "1005", 3, 7, 1, 1, D("3"), D("10.00"), D("30.00"), 0),
    (7, "1006", 3, 7, None, 4, D("5"), D("1.00"), D("5.00"), 0),
    (8, "1007", 4, 1, 4, 5, None, D("3.00"), None, 0),
    (9, "1009", 1, 8, 2, 3, D("-1"), D("4.25"), D("-4.25"), 0),
    (10, "1009", 1, 8, 2, 3, D("-1"), D("4.25"), D("-4.25"), 0),
]
TABLE_COUNTS = [("DIM_FECHA", 4), ("DIM_HORA", 8), ("DIM_PRODUCTO", 4), ("DIM_CLIENTE", 5), ("FACT_VENTAS", 10)]
NULL_FOREIGN_KEYS = [(0, 0, 1, 0)]
CANCELLATION_SUMMARY = [(0, 9, D("70.00"), D("10.88")), (1, 1, D("-5.00"), D("5.00"))]
SALES_BY_REGION = [("América del Sur", 2, D("40.00")), ("Asia-Pacífico", 3, D("18.50")),
                   ("América del Norte", 1, D("5.00")), ("Otra Región", 3, D("1.50")), ("Medio Oriente", 1, None)]
SALES_BY_DAY_PART = [("Noche", 4, D("26.50")), ("Madrugada", 2, D("15.00")), ("Mañana", 2, D("18.50")),
                     ("Tarde", 2, D("5.00"))]
TOP_PRODUCTS = [("100", "SIN DESCRIPCIÓN", 2, D("40.00")), ("A1", "RED MUG V3", 2, D("25.00")),
                ("20", "OAK FRAME", 3, D("0.00")), ("a1", "SMALL MUG", 1, None)]
