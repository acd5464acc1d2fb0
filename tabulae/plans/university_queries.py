"""Five benchmark graph-pattern queries over the university vocabulary.

They cover the classic shapes: a cyclic triangle, a star on one subject, a
snowflake of two linked stars, a triangle over two multi-valued edges and a
chain. Patterns are (subject, predicate, object) terms; '?' marks variables.
"""

from __future__ import annotations

from tabulae.functions.terms import RDF_TYPE
from tabulae.operators.patterns import Pattern

# Vocabulary namespace of the university graph.
UB = "http://ontology.campus.example/univ#"


def ub(local: str) -> str:
    return f"<{UB}{local}>"


TYPE = RDF_TYPE
UNIVERSITY_1 = "<http://www.univ1.example>"
DEPARTMENT_0_OF_1 = "<http://www.dept0.univ1.example>"

GRADUATE_TRIANGLE = (
    ["?X", "?Y", "?Z"],
    [
        Pattern("?X", TYPE, ub("GraduateStudent")),
        Pattern("?Y", TYPE, ub("University")),
        Pattern("?Z", TYPE, ub("Department")),
        Pattern("?X", ub("memberOf"), "?Z"),
        Pattern("?Z", ub("subOrganizationOf"), "?Y"),
        Pattern("?X", ub("undergraduateDegreeFrom"), "?Y"),
    ],
)

PROFESSOR_STAR = (
    ["?X", "?Y1", "?Y2", "?Y3"],
    [
        Pattern("?X", TYPE, ub("Professor")),
        Pattern("?X", ub("worksFor"), DEPARTMENT_0_OF_1),
        Pattern("?X", ub("name"), "?Y1"),
        Pattern("?X", ub("emailAddress"), "?Y2"),
        Pattern("?X", ub("telephone"), "?Y3"),
    ],
)

STUDENT_SNOWFLAKE = (
    ["?X", "?Y", "?Z"],
    [
        Pattern("?Y", ub("subOrganizationOf"), UNIVERSITY_1),
        Pattern("?Y", TYPE, ub("Department")),
        Pattern("?X", ub("memberOf"), "?Y"),
        Pattern("?X", TYPE, ub("Student")),
        Pattern("?X", ub("emailAddress"), "?Z"),
    ],
)

ADVISOR_COURSE_TRIANGLE = (
    ["?X", "?Y", "?Z"],
    [
        Pattern("?X", TYPE, ub("Student")),
        Pattern("?X", ub("advisor"), "?Y"),
        Pattern("?Y", TYPE, ub("Faculty")),
        Pattern("?X", ub("takesCourse"), "?Z"),
        Pattern("?Y", ub("teacherOf"), "?Z"),
        Pattern("?Z", TYPE, ub("Course")),
    ],
)

CHAIR_CHAIN = (
    ["?X", "?Y"],
    [
        Pattern("?Y", ub("subOrganizationOf"), UNIVERSITY_1),
        Pattern("?Y", TYPE, ub("Department")),
        Pattern("?X", ub("worksFor"), "?Y"),
        Pattern("?X", TYPE, ub("Chair")),
    ],
)

PROFESSOR_CONTACT_ROW = (
    ["?X", "?D", "?N", "?E"],
    [
        Pattern("?X", TYPE, ub("Professor")),
        Pattern("?X", ub("worksFor"), "?D"),
        Pattern("?X", ub("name"), "?N"),
        Pattern("?X", ub("emailAddress"), "?E"),
    ],
)
