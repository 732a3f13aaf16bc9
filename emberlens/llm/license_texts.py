"""Headers and main passages of common licences, with their labels.

What stands in square brackets names the licence and has to occur as it is;
the other words may differ a little.  A bracket holds three words or more.
"""

NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    """to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so""": "mit",
    """The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software.""": "mit",
    """The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties
    of merchantability, fitness for a particular purpose and noninfringement. In no event shall the [authors or copyright holders] be
    liable for any claim, damages or other liability""": "mit",
    "licensed under the [Apache License, Version 2.0]": "apache-2",
    """[you may not use this file except in compliance with the License]. You may obtain a copy of the License at
    http://www.[apache.org/licenses/LICENSE-2.0]""": "apache-2",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
    BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""": "apache-2",
    """Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive,
    no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform,
    sublicense, and distribute the Work and such Derivative Works in Source or Object form.""": "apache-2",
    "licensed under the [GNU General Public License, version 3]": "gpl-3",
    "licensed under the [GNU General Public License, version 2]": "gpl-2",
    """redistribute it and/or modify it under the terms of the [GNU General Public License] as published by the Free Software Foundation,
    [either version 3 of the License]""": "gpl-3",
    """redistribute it and/or modify it under the terms of the [GNU General Public License] as published by the Free Software Foundation;
    [either version 2 of the License]""": "gpl-2",
    """You may convey verbatim copies of the Program's source code as you receive it, in any medium, provided that you conspicuously and
    appropriately publish on each copy an appropriate copyright notice; [keep intact all notices stating that this License]""": "gpl-3",
    """You may copy and distribute verbatim copies of the Program's source code as you receive it, in any medium, provided that you
    conspicuously and appropriately publish on each copy an appropriate copyright notice and disclaimer of warranty; keep intact all the
    notices that [refer to this License]""": "gpl-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.""": "bsd",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
    the documentation and/or other materials provided with the distribution.""": "bsd",
    """any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect,
    incidental, special, exemplary, or consequential damages""": "bsd",
    "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]": "mpl-2",
    """Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: (a) under intellectual property rights (other
    than patent or trademark) Licensable by such Contributor to use, reproduce, make available, modify, display, perform, distribute, and
    otherwise exploit its Contributions""": "mpl-2",
    "licensed under a [Creative Commons Attribution-NonCommercial]": "cc-by-nc",
    "licensed under a [Creative Commons Attribution-ShareAlike]": "cc-by-sa",
    "All rights reserved. No part of this publication may be reproduced": "all-rights-reserved",
}
