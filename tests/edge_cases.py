"""A small hand-made flight file (all rows invented) that pins the delay jobs' semantics."""

HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,"
          "TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,"
          "TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,"
          "LateAircraftDelay")

FLIGHT_1 = "2007,1,1,1,,,,,XA,1,,,,,20,10,AAA,BBB,,,,0,,0,1,2,3,4,10"

EDGE_LINES = [
    HEADER,
    FLIGHT_1,
    '2008,1,7,1,,,,,XA,2,"N,2",,,,2,1,AAA,BBB,,,,0,,0,NA,NA,NA,NA,NA',
    "2008,4,4,5,,,,,XA,3,,,,,NA,NA,AAA,CCC,,,,1,B,0,NA,NA,NA,NA,NA",
    "2008,4,4,5,,,,,XA,4,,,,,99,99,AAA,CCC,,,,1,1,0,NA,NA,NA,NA,NA",
    HEADER,
    "2007,2,4,7,,,,,XB,5,,,,,-1,-3,BBB,AAA,,,,0,,0,NA,NA,NA,NA,NA",
    "2007,2,11,7,,,,,XB,6,,,,,1,-4,BBB,AAA,,,,0,,0,NA,NA,NA,NA,NA",
    "",
    "2008,13,1,8,,,,,XC,7,,,,,5,5,CCC,AAA,,,,0,,0,1,50,NA,NA,NA",
    "2008,3,4,2,,,,,XC,8,,,,,6,2,CCC,AAA,,,,0,,0,0,0,0,0,",
    "2006,3,7,2,,,,,XC,9,,,,,30,30,CCC,,,,,0,,0,NA,NA,NA,NA,NA",
]

EXPECTED = {
    "origin": [("XA", "AAA", 3), ("XB", "BBB", -3), ("XC", "CCC", 3)],
    "month": [("XA", "April", 0), ("XA", "January", 21), ("XB", "February", -3), ("XC", "", 11),
              ("XC", "March", 8)],
    "weekday": [("XA", "Friday", 0), ("XA", "Monday", 21), ("XB", "Sunday", -3), ("XC", "", 11),
                ("XC", "Tuesday", 60)],
    "airline": [("XA", "2008", 14), ("XB", "2007", -3), ("XC", "2008", 26)],
    "year": [("XA", "2007", 40), ("XA", "2008", 1), ("XB", "2007", -3), ("XC", "2006", 60), ("XC", "2008", 9)],
    "route": [("XA", "AAA", "BBB", 21), ("XA", "AAA", "CCC", 0), ("XB", "BBB", "AAA", -3), ("XC", "CCC", "AAA", 9)],
}


def write_lines(folder: str, lines: list[str], name: str = "flights.csv") -> str:
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return path


def with_field(line: str, index: int, value: str) -> str:
    parts = line.split(",")
    parts[index] = value
    return ",".join(parts)
