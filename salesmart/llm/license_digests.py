"""SHA-256 digests of whole licences in the canonical form of ``licenses``, with and without their appendix or title."""

DIGESTS = {
    "112ec88e10538d53ff83c75c9f49d65306f7866bb4eaf1b3c51fcdebda5384f6": "Apache-2.0",
    "425d44649c9cf7b8e1d71a7f94421f408756767d1c80e73c9f647d0c79141958": "Apache-2.0",
    "6caa9bf82c0ee809517a36f9c21cc58f4faaba6b0577dab1b9769b2a6e6df35a": "Apache-2.0",
    "8ce3e43b63fdf39702b26090c9a9edeaa6d477008ce9333e2a3ace582ca62a1f": "Apache-2.0",
    "94b0c9523f1943395b32005deb40acf73441311e75f40a899beb8428a330a1c4": "Apache-2.0",
    "ba4cf2169a1d4badd76114bd0c006b08a057b8bf73aa3b1bb25a06c389062f3d": "Apache-2.0",
    "02d36211664242c298b0a7c7360b3864ef3b0abf801efee0a522d9247e729a5a": "BSD-2-Clause",
    "2c7a2b60fb47ded784d3d37642c8fff83966aade2342f2df6ecc25d37430ec59": "BSD-2-Clause",
    "3889182aa40ac25ca452f474cc93817dd6fb79fe806177c73b8879ba3df22970": "BSD-2-Clause",
    "063fe5d207ee9798af7d4458a948b96e257af60fead09d5fbaaea27fe7e32c9e": "BSD-3-Clause",
    "2bcb0499816e47da52658ad1bc247a64f02ef3953d4c4c338555e16c85eeb0db": "BSD-3-Clause",
    "bfce6120e69d9fc61ed627365524feda948bb4f93c768273c72c093bf476169c": "BSD-3-Clause",
    "5282058d88d1f14fbdc8c447859f145682af5d19cc7b24dd67431a06e219ba7c": "CC-BY-SA-4.0",
    "c64bce282d504dcd4b1ee7c65c6b792a3b46ab4f5eb5f65c966f7c4118c86707": "CC-BY-SA-4.0",
    "d17a963c3f22fb648742b0a5b695a6f5f49b220a1a0244fe480957bad056d674": "CC-BY-SA-4.0",
    "e49efa6e4f1e9cfc2e37c09e42fc8afb1ca491fe0f97f9d6185a170f76f7d88b": "CC-BY-SA-4.0",
    "61ec233de38100b379678940614aab82cafac8c92033f15c7093bbb04944d723": "CC0-1.0",
    "f1e61fdb045270c3694853272efdba9107f8854bda65dc153a8ab1c2e43c8db7": "CC0-1.0",
    "3ababcd0666891c67175b7cefc68aa3d990a3590939b40a2fd6823b36f386596": "GPL-1.0",
    "6b55f7eecbcf793dd8828048b6a759ceaf9deef7f2fac5efbc8df37a93c59450": "GPL-1.0",
    "6db2759b75a32e2473ffdb2e181cca97010b9826d9bf42e0b6a7c39b6276c871": "GPL-1.0",
    "7508c340e27347f9e0c8769db3c024092a3e2e06d3c90da60c4b2a748abb1a33": "GPL-1.0",
    "7e43c2c6d7f182df9d190594679c354f47f92e0ac18a2d02ed060f2e074b1013": "GPL-1.0",
    "eb7bc09f3ef611bce0d9ee6334d5562783f13116617e10a8731552c15450b527": "GPL-1.0",
    "1db415b6213e780ffce40fed83d9fc1e23ba22fffaa0906a989cb79c62514fd4": "GPL-2.0",
    "850362c304707ae4bbb95c02afe40ebf9d82bf521cb4ba67f4405c00f44fd33e": "GPL-2.0",
    "bb48a9c9b3487ad59cc2215a5f86623a93edbe9dcac65aebf8a0383c47001bd9": "GPL-2.0",
    "cafe0679790bca4f27463229ff14502b7305689b21b3f087542343e39c507783": "GPL-2.0",
    "e481d859dc6d1630fc7f3e395e67fe83c1a32f284317f443409f91e023c5d92f": "GPL-2.0",
    "f137a6e221702b65eaa5cd87f1d504b1216ef760a55599e77464791b593f11cc": "GPL-2.0",
    "08113b9bf8261d7cc0ea6dba2cd826f5e4003e4c749d6e36516564d7399feb18": "GPL-3.0",
    "0e477214c86c34e00ab0859f3def679a0ee6ee542200b9337438794947a3db15": "GPL-3.0",
    "0f0df5f097b00cdcba0cde4af4a2fe0f51bce3beb06403bc74ad853dd8b1ce36": "GPL-3.0",
    "68f6c6d5a7b195ab906be42692fd5af20a936e46de42724e63a3b7e7ec52e2c9": "GPL-3.0",
    "78b1d1fb1f076a8e0e2fa0a25d3e3207a8670968b7a83296e330801de7bba864": "GPL-3.0",
    "9b8b617ed1a649af40c7a5cb12cb6d09d562c7c6c4c65d29333b7c0e5acdbaad": "GPL-3.0",
    "19d723a6dfc5e4316f8bb29692ba4eb6cd9452fb609e6a3f451f7385dcef008a": "LGPL-2.0",
    "255888e841be8737259e82fca971853174ae29d9b7f2fe22278a293bbe8e699d": "LGPL-2.0",
    "5805eba6646f31ba46639a2a603a45056bf92ef41aaab2a80b38d61236f88062": "LGPL-2.0",
    "9cea7b4074c589c461946256abe47d2a8e524f9757cdde8eb01538f5dea1ba74": "LGPL-2.0",
    "d11b70a2dfa896debb1e87560211cc5ff566c1cb81f0e3339edb2d7e1efe5f4b": "LGPL-2.0",
    "e157ad77f8f3315d00b25a821c4ae0ec8a657650510b77a52e1ddd71c6d0b217": "LGPL-2.0",
    "038d69ef0a7dc007d15d3714d02a4c717db3b96e19a56b5120ea44be4b0a1291": "LGPL-2.1",
    "88578835c808887ec1f9913e224c15453379cbe5ed77e84be14fe5f933626141": "LGPL-2.1",
    "d58874241f20b47c0d812a8acf437fd11b5a3f6a906826bdc031570d7f3ba9ad": "LGPL-2.1",
    "e8508eacaeb371109babee6454fdac125ca195006f4075e1c6a37a21f36401a8": "LGPL-2.1",
    "fb00787f6e9d036910e08673a85315fd38f1382d331e83c24b5fb16be052a411": "LGPL-2.1",
    "fff21b83d8c38fe3bf76a3315604549829febf98238a0e90a68aaf97b21ef8a0": "LGPL-2.1",
    "12e6ff7f27e0165356edac322baf4f4d2890ebe909b411365d88a8911b18aae2": "LGPL-3.0",
    "6602c408694abe1bb9f017235e464b80c45b7d500cf147d52f239513607209f3": "LGPL-3.0",
    "4cabe7a78fd77da2d52b1a2929bf10219e45cfc14279d76a49774370a74b3d17": "MPL-2.0",
    "5c52293944b1cb21a22557fc5d6bf6a080a8e8d3d635e921f5727daf4bc1ae36": "MPL-2.0",
    "da79d8c581c2a42b486948b54a56ee2dd7a105d8eceaa4203dfe5e0433d433b3": "MPL-2.0",
    "fda4ed4a13c86ab7ecdb336e9c08eeabee86d001d5c6c1553fffc9a22f5f2fd3": "MPL-2.0",
}
