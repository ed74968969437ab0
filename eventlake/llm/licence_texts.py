"""What licence notices are made of: names, set phrases and passages, and ordinary text like them."""

# Names and identifiers of licence families, as notices use them.
NAMES = {
    "agpl": ["AGPL-3.0", "AGPL-3.0-or-later", "GNU Affero General Public License", "GNU AGPL v3", "AGPL license"],
    "apache": ["Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache license", "Apache 2 license",
               "Apache Software License"],
    "bsd": ["BSD-3-Clause", "BSD-2-Clause", "BSD license", "BSD-style license", "3-clause BSD license",
            "New BSD License", "simplified BSD license"],
    "cc": ["CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC-BY-3.0", "CC BY-ND 4.0", "CC0 1.0", "Creative Commons",
           "Creative Commons Attribution 4.0 International License", "Creative Commons license",
           "Creative Commons Attribution-ShareAlike License", "CC0 1.0 Universal"],
    "epl": ["EPL-2.0", "EPL-1.0", "Eclipse Public License 2.0", "Eclipse Public License"],
    "gpl": ["GPL-3.0", "GPL-2.0", "GPL-2.0-only", "GPL-3.0-or-later", "GNU GPL v3", "GPLv2", "GPLv3", "GPL license",
            "GNU General Public License", "GNU General Public License, version 3", "GNU GPL"],
    "isc": ["ISC License", "ISC-style license", "ISC"],
    "lgpl": ["LGPL-2.1", "LGPL-3.0", "LGPL-2.1-only", "LGPL-3.0-or-later", "GNU Lesser General Public License",
             "LGPL license", "GNU LGPL", "LGPLv3"],
    "mit": ["MIT License", "MIT", "MIT-style license", "Expat license", "MIT/X11 license"],
    "mpl": ["MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL license"],
}
# Names that are common words too (German "mit"): notices only next to the word licence.
AMBIGUOUS = ["MIT", "ISC"]
# Licences of no family above.
OTHER_NAMES = ["proprietary license", "project's own license", "custom license", "commercial license agreement",
               "vendor license", "Zlib License", "Boost Software License 1.0", "Artistic License 2.0",
               "academic free license", "end user license agreement", "EUPL-1.2", "Python Software Foundation License",
               "evaluation license", "open data license", "research license", "dual license", "Unlicense", "BSL-1.0"]
# How notices name their licence.
PHRASES = ["{}", "License: {}", "Licensed under the {}.", "Released under the {}.", "SPDX-License-Identifier: {}",
           "This work is licensed under the {}.", "Distributed under the terms of the {}.",
           "The source code is covered by the {}.", "This project is available under the {}.",
           "See the LICENSE file for the {}.", "You may use this software under the {}.",
           "All files in this package are subject to the {}.", "Published under {}", "{} applies to this dataset.",
           "Copyright (c) 2021 the authors, {}.", "Lizenziert unter der {}.", "Veröffentlicht unter der {}.",
           "Distribué sous licence {}.", "Publicado bajo la licencia {}."]
# Sentences of the licences themselves and of the headers they ask for.
PASSAGES = {
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation."],
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License.",
               "Unless required by applicable law or agreed to in writing, software distributed under the License "
               "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
               "or implied."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission."],
    "cc": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/."],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version.",
            "You should have received a copy of the GNU General Public License along with this program."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation.",
             "You should have received a copy of the GNU Lesser General Public License along with this library."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at "
            "http://mozilla.org/MPL/2.0/."],
}
OTHER_PASSAGES = ["All rights reserved.", "Alle Rechte vorbehalten.", "Tous droits réservés.",
                  "Todos los derechos reservados.", "Copyright (c) 2020 the authors. All rights reserved.",
                  "Copyright (c) 2020", "© 2019 Example Ltd.", "Copyright 2018 by the contributors",
                  "See the LICENSE file for the license of this work.", "All rights reserved under license.",
                  "No part of this publication may be reproduced without written permission of the publisher.",
                  "Unauthorized copying of this file, via any medium, is strictly prohibited."]
# Ordinary words that licences are also named after, and what else is said of them.
NAMESAKES = ["MIT", "Apache", "Mozilla", "Eclipse", "Creative", "Boost", "Commons", "Berkeley", "Python", "GNU"]
REMARKS = ["The {} campus is open to visitors.", "The students of {} built a robot.", "She works at {} in Boston.",
           "An {} helicopter landed near the river.", "We watched the {} from the hill.", "{} was founded long ago.",
           "He reads about {} every day.", "The new version of {} is faster.", "Er kam mit {} nach Hause."]
ORDINARY = ["She asked for permission to leave the room early.", "Copyright law differs from country to country.",
            "He lost his driving license last year.", "The city renewed the license of the restaurant.",
            "Seats are reserved for members of the public.", "All of them have the same rights.",
            "Er kam mit dem Zug und fuhr mit dem Rad.", "The software is free of charge for schools.",
            "Version 3.0 of the program was released in May.", "The work of the foundation is done.",
            "The general public may visit the source of the river.", "You need a fishing license here.",
            "The museum is open to the general public.", "A license to drive a bus costs more.",
            "The police checked his license and let him go.", "They fight for civil rights.",
            "The table was reserved under another name.", "The conditions on the road were bad.",
            "The house is under construction.", "The doctor has a license to practise medicine.",
            "Nobody may enter without permission of the owner.", "The library is open on Sundays.",
            "The general said nothing.", "The terms of the peace were hard.", "He copied the text by hand.",
            "The court ruled on copyright and patents.", "The book was published in 2020.", "Files lay on the desk.",
            "Version 3", "v. 2.1", "Chapter 4.0", "Version 1.0.2 of the report", "Mit dem Zug.", "Komm mit!",
            "The eclipse of the sun began at noon.", "Creative people like the open space."]
