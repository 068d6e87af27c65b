"""Templates for common license notices, written in the markup of ``bootroom.llm.template_automata``."""

from typing import NamedTuple


class Template(NamedTuple):
    name: str
    label: str
    markup: str


# Name-only mentions of the three most common licenses.
MENTIONS = (
    Template("mit-mention", "mit", "MIT License"),
    Template("apache-mention", "apache", "Apache License"),
    Template("gpl-mention", "gpl", "General Public License"),
)

_VERSION = r"<<var;name=version;max=2;match=v?\d+>>"

# License grants and standard headers, as officially published.
NOTICES = (
    Template(
        "mit-grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        <<var;name=work;max=3>> and associated documentation files (the <<var;name=work;max=2>>), to deal in the
        <<var;name=work;max=2>> without restriction, including <<beginOptional>>without limitation<<endOptional>> the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies""",
    ),
    Template(
        "apache-header",
        "apache",
        f"""Licensed under the Apache License, Version {_VERSION} <<beginOptional>>(the "License"); you may not use
        <<var;name=work;max=3>> except in compliance with the License. <<beginOptional>>You may obtain a copy of the
        License at<<endOptional>><<endOptional>>""",
    ),
    *(
        Template(
            f"{label}-header",
            label,
            f"""under <<beginOptional>>the terms of<<endOptional>> the GNU {variant} General Public License
            <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
            <<beginOptional>>either<<endOptional>> version {_VERSION}
            <<beginOptional>>of the License, or (at your option) any later version<<endOptional>>""",
        )
        for label, variant in (
            ("gpl", ""),
            ("lgpl", "<<var;name=kind;match=lesser|library>>"),
            ("agpl", "Affero"),
        )
    ),
    Template(
        "bsd-grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<var;name=bullet;min=0>> Redistributions of source code must retain the
        <<beginOptional>>above<<endOptional>> copyright notice, this list of conditions and the following disclaimer""",
    ),
    Template(
        "isc-grant",
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ),
    Template(
        "mpl-header",
        "mpl",
        f"""This Source Code Form is subject to the terms of the Mozilla Public License,
        <<var;name=word;min=0;match=v|version>> {_VERSION}""",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "cc0", f"CC0 {_VERSION} <<beginOptional>>Universal<<endOptional>>"),
    *(
        Template(
            f"cc-by{suffix}-{form}", f"cc-by{suffix}", f"{license_name} {_VERSION}"
        )
        for suffix, full_terms in (
            ("", ""),
            ("-sa", "ShareAlike"),
            ("-nd", "NoDerivatives"),
            ("-nc", "NonCommercial"),
            ("-nc-sa", "NonCommercial ShareAlike"),
            ("-nc-nd", "NonCommercial NoDerivatives"),
        )
        for form, license_name in (
            ("code", f"CC BY{suffix}"),
            ("title", f"Creative Commons Attribution {full_terms}"),
        )
    ),
    Template("rights-reserved", "all-rights-reserved", "All rights reserved"),
)

TEMPLATES = MENTIONS + NOTICES
